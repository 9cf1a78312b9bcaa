"""Configuration for storing the data layers in an S3-compatible object store.

All jobs access storage through Hadoop paths, so they only need an `s3a://` root. The cluster must
have `hadoop-aws` and the AWS SDK on its classpath.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings scoped to a single bucket.

    Attributes:
        endpoint: Service endpoint, or None for Amazon S3.
        access_key, secret_key: If None, use Hadoop's credential provider chain, which includes the
            standard environment variables and instance roles.
        path_style: Use path-style access (bucket in the URL path instead of the hostname), which
            most self-hosted stores require.
    """

    bucket: str
    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = False
    use_tls: bool = True

    def __post_init__(self) -> None:
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("give both the access key and the secret key, or neither")

    def uri(self, prefix: str = "") -> str:
        return f"s3a://{self.bucket}/{prefix.strip('/')}"

    def hadoop_options(self) -> dict[str, str]:
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(self.use_tls).lower(),
        }
        prefix = f"fs.s3a.bucket.{self.bucket}"
        return {
            f"{prefix}.{name}": value
            for name, value in options.items()
            if value is not None
        }

    def session_settings(self, jars: Sequence[str] = ()) -> dict[str, str]:
        """Return settings for a new session. Pass connector `jars` if the cluster lacks them."""
        options = {
            "fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
            **self.hadoop_options(),
        }
        settings = {f"spark.hadoop.{name}": value for name, value in options.items()}
        return {**settings, "spark.jars": ",".join(jars)} if jars else settings

    def attach(self, spark: SparkSession) -> None:
        """Configure a running session.

        Call this before first accessing the bucket, because Hadoop caches the file system.
        """
        for name, value in self.hadoop_options().items():
            spark.conf.set(name, value)
