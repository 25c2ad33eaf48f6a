"""Configuration for an S3-compatible store. Requires ``hadoop-aws`` on Spark's classpath."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Maps each setting to its environment variable.
ENVIRONMENT_VARIABLES = {
    "endpoint": "S3_ENDPOINT_URL",
    "port": "BUCKET_PORT",
    "access_key": "AWS_ACCESS_KEY_ID",
    "secret_key": "AWS_SECRET_ACCESS_KEY",
    "input_bucket": "DATA_REPOSITORY_BUCKET",
    "output_bucket": "BUCKET_NAME",
}


@dataclass(frozen=True)
class ObjectStore:
    """Input and output bucket settings. Uses TLS unless the endpoint starts with ``http://``."""

    endpoint: str
    port: str
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)
    input_bucket: str
    output_bucket: str

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "ObjectStore":
        missing = [
            name for name in ENVIRONMENT_VARIABLES.values() if not environment.get(name)
        ]
        if missing:
            raise ValueError(
                f"the object store needs the environment variables {missing}"
            )
        return cls(
            **{key: environment[name] for key, name in ENVIRONMENT_VARIABLES.items()}
        )

    def hadoop_options(self) -> dict[str, str]:
        """Return per-bucket S3A options, so that other buckets are unaffected."""
        options = {
            "endpoint": f"{self.endpoint.rstrip('/')}:{self.port}",
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": "true",
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        return {
            f"fs.s3a.bucket.{bucket}.{option}": value
            for bucket in (self.input_bucket, self.output_bucket)
            for option, value in options.items()
        }

    def configure(self, spark: SparkSession) -> None:
        """Set the S3A options on the session and on the SparkContext, which checkpoints use."""
        for option, value in self.hadoop_options().items():
            spark.conf.set(option, value)
            spark.sparkContext._jsc.hadoopConfiguration().set(option, value)

    def startup_settings(self) -> dict[str, str]:
        """Return the config for a new session, which opens its checkpoint directory at startup."""
        return {
            f"spark.hadoop.{option}": value
            for option, value in self.hadoop_options().items()
        }

    def input_path(self, key: str) -> str:
        return f"s3a://{self.input_bucket}/{key.strip('/')}"

    def output_path(self, key: str) -> str:
        return f"s3a://{self.output_bucket}/{key.strip('/')}"
