"""Test listing, reading and mirroring files in object storage."""

import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from lakedeps.session import session_settings
from lakedeps.sources import objects, stores
from lakedeps.sources.snapshot import LAYER_FOLDERS
from tests.comparison import collect_sorted
from tests.odd_lake import OBJECTS, make_df, write_files


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("store") / "odd root+%é", OBJECTS)


@pytest.mark.parametrize(
    "prefix", ["", "ddl", "ddl/Bronze/v", "ddl/a/b/c/", "ddl/*", "nothing"]
)
def test_scan_objects_filters_by_prefix_and_preserves_content(spark, root, prefix):
    expected = [
        (name, len(content), content)
        for name, content in sorted(OBJECTS.items())
        if name.startswith(prefix)
    ]
    assert collect_sorted(objects.scan_objects(spark, root, prefix)) == expected


def test_scan_scripts_reads_only_top_level_sql_files_in_layer_folders(spark, root):
    wide_text = OBJECTS["ddl/Gold/wide.sql"].decode("utf-8", "replace")
    assert collect_sorted(objects.scan_scripts(spark, LAYER_FOLDERS, root)) == [
        ("bronze", "ddl/Bronze/.hidden.sql", ".hidden", "from erp.hidden"),
        ("bronze", "ddl/Bronze/_draft.sql", "_draft", "from erp.draft"),
        ("bronze", "ddl/Bronze/empty.sql", "empty", ""),
        ("bronze", "ddl/Bronze/plain.sql", "plain", "select 1 from erp.orders\r\n"),
        ("gold", "ddl/Gold/wide.sql", "wide", wide_text),
        ("silver", "ddl/Silver/[é]*.sql", "[é]*", "-- caf\ufffd\nfrom bronze.orders"),
        (
            "silver",
            "ddl/Silver/my table+1%20.sql_old.sql",
            "my table+1%20_old",
            "\ufeffselect 1 from bronze.orders",
        ),
    ]


def test_layers_can_share_folder_uri(spark, root):
    folder = f"file:{root}/ddl_backup"
    scripts_df = objects.scan_scripts(spark, {"silver": folder, "gold": folder + "/"})
    assert collect_sorted(scripts_df.select("layer", "path")) == [
        ("gold", f"{folder}/x.sql"),
        ("silver", f"{folder}/x.sql"),
    ]


def test_scan_scripts_uses_manifest_instead_of_listing_folders(spark, root):
    manifest_rows = [
        (name, len(content) or None)
        for name, content in OBJECTS.items()
        if name != "ddl/Gold/wide.sql"
    ]
    result_df = objects.scan_scripts(
        spark,
        LAYER_FOLDERS,
        root,
        make_df(spark, "name STRING, size BIGINT", manifest_rows * 2),
    )
    assert collect_sorted(result_df) == collect_sorted(
        objects.scan_scripts(spark, LAYER_FOLDERS, root).filter("layer != 'gold'")
    )


def test_scan_objects_uses_manifest_instead_of_listing_store(spark, root):
    manifest_df = make_df(
        spark,
        "name STRING, size BIGINT",
        [("ddl.txt", None), ("ddl.txt", 1), ("DDL/x.sql", 0)],
    )
    assert collect_sorted(objects.scan_objects(spark, root, "ddl", manifest_df)) == [
        ("ddl.txt", 24, OBJECTS["ddl.txt"])
    ]


def test_scan_scripts_raises_on_missing_folder(spark, root):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        objects.scan_scripts(spark, {"gold": "missing"}, root).count()


def test_mirror_is_exact_copy_regardless_of_batch_size(
    spark, root, tmp_path, monkeypatch
):
    monkeypatch.setattr(objects, "_BYTES_PER_BATCH", 20)
    monkeypatch.setattr(objects, "_ENTRIES_PER_BATCH", 2)
    assert objects.write_objects(
        objects.scan_objects(spark, root), str(tmp_path)
    ) == len(OBJECTS)
    copied = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert copied == OBJECTS


def test_write_objects_rejects_path_traversal(spark, tmp_path):
    path_traversal_df = make_df(
        spark, "name STRING, content BINARY", [("a/../../outside", b"x")]
    )
    with pytest.raises(PythonException, match="outside its root"):
        objects.write_objects(path_traversal_df, str(tmp_path / "root"))
    assert not (tmp_path / "outside").exists()


def test_hadoop_uris_are_converted_to_arrow_uris():
    # The hostnames are placeholders.
    expected_uris = {
        "s3a://bucket/s3a:": "s3://bucket/s3a:",
        "wasbs://box@account.blob.example/a.blob.sql": "abfss://box@account.dfs.example/a.blob.sql",
        "hdfs://example:8020/ddl": "hdfs://example:8020/ddl",
    }
    assert {
        uri: stores.store_from_uri(uri, {}.get).uri for uri in expected_uris
    } == expected_uris


def test_resolve_store_uses_session_credentials_and_endpoints(spark, monkeypatch):
    # The credentials and hostnames are placeholders; no connections are made.
    settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.lake.access.key": "own",
        "fs.s3a.secret.key": "hidden",
        "fs.s3a.endpoint": "store.example:9000",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.azure.account.key.account.blob.example": "aGlkZGVu",
        "fs.gs.project.id": "project",
    }
    monkeypatch.setattr(
        stores, "Folder", lambda _, location: SimpleNamespace(uri=lambda: location)
    )
    uris = (
        "s3a://lake/my%20ddl",
        "wasbs://box@account.blob.example/ddl",
        "gs://lake/",
        "abfs://box@other.dfs.example/",
    )
    with session_settings(spark, settings):
        s3, azure, gcs, unconfigured = (
            stores.resolve_store(spark, uri) for uri in uris
        )
    assert (s3.base, azure.base, gcs.base) == (
        "lake/my ddl",
        "box/ddl",
        "lake/",
    ) and "hidden" not in repr(s3)
    endpoint = {"endpoint_override": "store.example:9000", "scheme": "http"}
    assert s3.options == {"access_key": "own", "secret_key": "hidden", **endpoint}
    authorities = {
        "blob_storage_authority": ".blob.example",
        "dfs_storage_authority": ".dfs.example",
    }
    assert azure.options == {
        "account_name": "account",
        "account_key": "aGlkZGVu",
        **authorities,
    }
    assert (gcs.options, unconfigured.options) == ({"project_id": "project"}, {})


def test_decode_script_replaces_invalid_utf8_per_unicode_recommendation(spark):
    # Generate random sequences of UTF-8 lead and continuation bytes.
    rng = random.Random(5)
    alphabet = b"a\x00\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe9\xed\xf0\xf1\xf4\xf5\xff"
    contents = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5_000)]
    decoded_df = make_df(spark, "content BINARY", zip(contents)).select(
        "content", objects.decode_script("content")
    )
    assert [
        row
        for row in decoded_df.collect()
        if row[0].decode("utf-8", "replace") != row[1]
    ] == []
