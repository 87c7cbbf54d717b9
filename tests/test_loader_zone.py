from pathlib import Path

import pytest

from feedmill.errors import DefinitionError, MissingSnapshotError
from feedmill.sources import storage
from feedmill.sources.loader_zone import LoaderZone


@pytest.fixture(params=["local", "mounted"])
def zone(spark, tmp_path, request):
    """Return a LoaderZone on tmp_path, via a local path or a ViewFS URI only Hadoop can open."""
    location = str(tmp_path)
    if request.param == "mounted":
        mount_table = f"store{abs(hash(tmp_path))}"
        link_conf_key = f"fs.viewfs.mounttable.{mount_table}.link./product"
        spark._jsc.hadoopConfiguration().set(link_conf_key, tmp_path.as_uri())
        location = f"viewfs://{mount_table}/product"
    return LoaderZone(spark, location, folders="feed/X_{TABLE}")


def release(zone, **values: str) -> None:
    with zone.release() as transaction:
        for table, value in values.items():
            transaction.replace(
                table, zone.spark.range(1).selectExpr(f"string({value}) AS value")
            )


def read_committed_tables(base_dir: Path) -> dict[str, str]:
    return {
        table_dir.name: "".join(
            part_file.read_text() for part_file in table_dir.glob("part-*.csv")
        )
        for table_dir in (base_dir / "feed").iterdir()
        if (table_dir / "_SUCCESS").exists()
    }


def test_release_updates_all_tables_or_none(zone, tmp_path):
    release(zone, a="1", b="1")
    with pytest.raises(Exception, match="failed by the test"):
        release(zone, a="2", b="raise_error('failed by the test')")
    assert read_committed_tables(tmp_path) == {"X_A": "1\n", "X_B": "1\n"}
    release(zone, a="3", b="3")
    assert read_committed_tables(tmp_path) == {"X_A": "3\n", "X_B": "3\n"}
    assert {part_file.suffix for part_file in tmp_path.rglob("part-*")} == {".csv"}


def test_next_run_completes_interrupted_release(zone, tmp_path, monkeypatch):
    release(zone, a="1", b="1")
    original_rename = storage.rename

    def fail_on_table_b(spark, path, new_path):
        if "X_B" in path:
            raise OSError("stopped by the test")
        original_rename(spark, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(storage, "rename", fail_on_table_b)
        release(zone, a="2", b="2")
    with pytest.raises(MissingSnapshotError):
        zone.read("b", zone.spark.range(1).schema)
    release(zone, a="3")
    release(zone, c="4")
    assert read_committed_tables(tmp_path) == {"X_A": "3\n", "X_B": "2\n", "X_C": "4\n"}


@pytest.mark.parametrize(
    "folders", ["fixed", "../{table}", "/{table}", "_releases/{table}"]
)
def test_rejects_folder_templates_that_collide_or_escape_the_zone(spark, folders):
    with pytest.raises(DefinitionError):
        LoaderZone(spark, "/product", folders=folders)
