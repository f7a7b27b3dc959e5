from datetime import datetime

from holdlake.schema import INTEGER, TEXT, struct_of
from holdlake.sources.frames import create_local_df
from holdlake.sources.landing import (
    Delivery,
    Landing,
    scan_activity_files,
    assign_parts_by_split,
)
from tests.support import write_activity_file, get_physical_plan, rows, settings

NUMBERED_LINES_SCHEMA = struct_of(file_id=INTEGER, line_id=INTEGER, line_text=TEXT)


def test_scan_is_empty_without_activity_files(spark, tmp_path):
    write_activity_file(tmp_path, "20200301.lst.tmp", ["leftover"])
    (tmp_path / "notes.lst").write_text("stranger\n")
    (tmp_path / "holds_activity_for_20200301.lst").write_text("wrong case\n")
    assert rows(scan_activity_files(spark, str(tmp_path))) == []
    assert rows(scan_activity_files(spark, str(tmp_path / "missing"))) == []


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path):
    texts = ["" if i % 7 == 0 else f"{i}|" + "x" * (i % 900) for i in range(1, 400)]
    write_activity_file(tmp_path, "20200301.lst", texts)
    landing = Landing(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert (
            landing.scan(landing.deliveries()).select("split_start").distinct().count()
            > 10
        )
        lines = scan_activity_files(spark, landing.root)
    assert rows(lines, "line_id", "line_text") == list(enumerate(texts, 1))


def test_scan_handles_mixed_line_endings(spark, tmp_path):
    write_activity_file(tmp_path, "20200301.lst", []).write_bytes(b"a\r\n\r\nb\nc")
    lines = scan_activity_files(spark, str(tmp_path))
    assert rows(lines, "line_id", "line_text") == [
        (1, "a"),
        (2, ""),
        (3, "b"),
        (4, "c"),
    ]


def test_scan_distinguishes_file_versions_with_special_characters_in_path(
    spark, tmp_path
):
    folder, suffix = tmp_path / "in [box].lst", "20200301 10:30 a+b%20[1]{x}*#.lst"
    first_mtime = datetime(2020, 3, 8, 2, 30)
    second_mtime = datetime(2020, 3, 9)
    write_activity_file(folder, suffix, ["first"], first_mtime)
    write_activity_file(folder / "day=2", suffix, ["second"], second_mtime)
    file_name = f"Holds_activity_for_{suffix}"
    assert rows(scan_activity_files(spark, f"file://{folder}/")) == [
        (file_name, file_name, first_mtime, 1, "first"),
        (f"day=2/{file_name}", file_name, second_mtime, 1, "second"),
    ]


def test_copy_preserves_lines_and_mtimes_without_shuffle(spark, tmp_path):
    source = Landing(spark, f"{tmp_path}/source")
    landing = Landing(spark, f"{tmp_path}/landing")
    write_activity_file(
        source.root, "20200301 12:30 [a]+%20\u00e9.lst", map(str, range(3000))
    )
    write_activity_file(
        source.root, "20200302.lst", ["\N{BYTE ORDER MARK}" * 2 + "x"] * 1000
    )
    write_activity_file(source.root, "20200303.lst", [])
    source_files = source.deliveries()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        landing.copy(source, dict(zip(source_files, source_files)))
    assert landing.deliveries() == source_files
    assert rows(landing.read(source_files)) == rows(source.read(source_files))
    assert landing.read(source_files).count() == 4000
    assert "Exchange" not in get_physical_plan(
        assign_parts_by_split(source.scan(source_files))
    )


def test_multipart_delivery_requires_success_marker(spark, tmp_path):
    delivery_dir = tmp_path / "Holds_activity_for_20200301.lst"
    delivery_dir.mkdir()
    (delivery_dir / "part-1").write_text("c\n")
    (delivery_dir / "part-0").write_text("a\nb\n")
    assert Landing(spark, str(tmp_path)).deliveries() == []
    (delivery_dir / "_SUCCESS").touch()
    lines = scan_activity_files(spark, str(tmp_path))
    assert rows(lines, "line_id", "line_text") == [(1, "a"), (2, "b"), (3, "c")]


def test_deliveries_round_trip_through_write_and_read(spark, tmp_path):
    texts = {
        1: [f"\N{BYTE ORDER MARK}{i}" for i in range(25)],
        2: ["", " a|b ", ""],
        3: [],
    }
    names = {file_id: f"Holds_activity_for_2020030{file_id}.lst" for file_id in texts}
    mtime = datetime(2020, 3, 8, 2, 30, 1, 234000)
    targets = {
        file_id: Delivery(f"new/{name}", name, mtime) for file_id, name in names.items()
    }
    lines = [
        (file_id, i, text)
        for file_id in texts
        for i, text in enumerate(texts[file_id], 1)
    ]
    landing = Landing(spark, str(tmp_path))
    landing.write(
        create_local_df(spark, reversed(lines), NUMBERED_LINES_SCHEMA),
        targets,
        lines_per_part=3,
    )

    assert landing.deliveries() == list(targets.values())
    assert [(tmp_path / "new" / name).is_dir() for name in names.values()] == [
        True,
        False,
        False,
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["new"]
    actual = rows(
        landing.read(landing.deliveries()), "file_name", "line_id", "line_text"
    )
    assert actual == [
        (names[file_id], line_id, text) for file_id, line_id, text in lines
    ]
