"""Trip analyses, each implemented as a DataFrame transformation."""
