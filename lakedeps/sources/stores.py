"""Configure Arrow file systems for tasks, using credentials and endpoints from the session's Hadoop settings."""

import posixpath
import sys
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from lakedeps.sources.folders import Folder, hadoop_settings

# Pickle this module's classes by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SettingsGetter = Callable[[str], str | None]

# Arrow option names mapped to Hadoop config key suffixes.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}
_AZURE_OPTIONS = {
    "account_key": "account.key",
    "sas_token": "sas.fixed.token",
    "client_id": "account.oauth2.client.id",
    "client_secret": "account.oauth2.client.secret",
}


@dataclass
class Store:
    """Connection settings for a root folder. Without ``options``, a task uses the URI and its own environment."""

    uri: str
    client: str | None = None
    base: str = ""
    options: dict = field(default_factory=dict, repr=False)

    @cached_property
    def connection(self) -> tuple[fs.FileSystem, str]:
        """The file system and the root path with a trailing slash. Access this only inside a task."""
        if self.options:
            return getattr(fs, self.client)(**self.options), posixpath.join(
                self.base, ""
            )
        filesystem, base_path = fs.FileSystem.from_uri(self.uri)
        return filesystem, posixpath.join(base_path, "")


def resolve_store(spark: SparkSession, location: str) -> Store:
    """Resolve a path or URI to a store. Secrets come from the Hadoop settings or a configured credential provider."""
    hadoop_conf = hadoop_settings(spark)
    return store_from_uri(
        Folder(spark, location).uri(),
        lambda key: "".join(hadoop_conf.getPassword(key) or ()) or None,
    )


def store_from_uri(uri: str, get_setting: SettingsGetter) -> Store:
    """Build a store from a Hadoop URI and its settings. Arrow uses the same client for Azure Blob Storage and ADLS."""
    parsed_uri = urlsplit(uri)
    container, _, host = parsed_uri.netloc.rpartition("@")
    if parsed_uri.scheme in ("s3", "s3a", "s3n"):
        uri, client, options = (
            f"s3://{host}{parsed_uri.path}",
            "S3FileSystem",
            _s3_options(host, get_setting),
        )
    elif parsed_uri.scheme in ("abfs", "abfss", "wasb", "wasbs"):
        uri = f"{parsed_uri.scheme.replace('wasb', 'abfs')}://{parsed_uri.netloc.replace('.blob.', '.dfs.', 1)}{parsed_uri.path}"
        client, options = "AzureFileSystem", _azure_options(
            container, host, get_setting
        )
    elif parsed_uri.scheme == "gs":
        client, options = "GcsFileSystem", _gcs_options(get_setting)
    else:
        return Store(uri)
    base_path = (container or host) + unquote(parsed_uri.path)
    return Store(
        uri,
        client,
        base_path,
        {name: value for name, value in options.items() if value},
    )


def _s3_options(bucket: str, get_setting: SettingsGetter) -> dict:
    def get_bucket_setting(key: str) -> str:
        return (
            get_setting(f"fs.s3a.bucket.{bucket}.{key}")
            or get_setting(f"fs.s3a.{key}")
            or ""
        )

    options = {name: get_bucket_setting(key) for name, key in _S3_OPTIONS.items()}
    if not options["access_key"]:
        options |= {
            "role_arn": get_bucket_setting("assumed.role.arn"),
            "anonymous": "Anonymous" in get_bucket_setting("aws.credentials.provider"),
        }
    return options | {
        "scheme": (
            "http"
            if get_bucket_setting("connection.ssl.enabled").lower() == "false"
            else None
        )
    }


def _azure_options(container: str, host: str, get_setting: SettingsGetter) -> dict:
    def get_account_setting(key: str) -> str:
        return (
            get_setting(f"fs.azure.{key}.{host}")
            or get_setting(f"fs.azure.{key}")
            or ""
        )

    options = {name: get_account_setting(key) for name, key in _AZURE_OPTIONS.items()}
    sas_token = options["sas_token"] or get_account_setting(f"sas.{container}")
    options["sas_token"] = sas_token and "?" + sas_token.lstrip("?")
    options["tenant_id"] = (
        urlsplit(get_account_setting("account.oauth2.client.endpoint"))
        .path.lstrip("/")
        .partition("/")[0]
    )
    if not any(options.values()):
        return {}
    account, _, domain = host.split(".", 2)
    authorities = {
        f"{service}_storage_authority": f".{service}.{domain}"
        for service in ("blob", "dfs")
    }
    return {"account_name": account, **authorities, **options}


def _gcs_options(get_setting: SettingsGetter) -> dict:
    endpoint = urlsplit(get_setting("fs.gs.storage.root.url") or "")
    return {
        "project_id": get_setting("fs.gs.project.id"),
        "scheme": endpoint.scheme,
        "endpoint_override": endpoint.netloc,
        "anonymous": get_setting("fs.gs.auth.type") == "UNAUTHENTICATED",
    }
