"""File sources on small files the tests write: CSV sheets, listings,
reader logs and an image catalogue. All file contents are made up."""

from __future__ import annotations

import json

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from troutline.plans.fish import parse_tag_lines
from troutline.sources.files import flatten_asset_catalog, list_files, read_csv_table, read_reader_logs


def test_read_csv_table_with_header(spark, tmp_path):
    p = tmp_path / "sheet.csv"
    # Made-up sheet: byte-order mark, padded fields, NA, an empty cell, a quoted line break.
    p.write_text('\ufeffsite , length,comment\n 101 , 55.5 ,"two\nlines"\nNA,,plain\n102,abc,  x  \n', encoding="utf-8")
    schema = StructType(
        [StructField("site", IntegerType()), StructField("length", DoubleType()), StructField("comment", StringType())]
    )
    rows = sorted(read_csv_table(spark, str(p), schema).collect(), key=lambda r: (r.site is None, r.site or 0))
    assert [tuple(r) for r in rows] == [(101, 55.5, "two\nlines"), (102, None, "x"), (None, None, "plain")]


def test_read_csv_table_without_header(spark, tmp_path):
    p = tmp_path / "log.csv"
    # Made-up headerless reader lines.
    p.write_text("01/06/2024 10:00:00 TAG 900228000123456\nNA\n", encoding="utf-8")
    rows = read_csv_table(spark, str(p), header=False).collect()
    assert rows[0].X1 == "01/06/2024 10:00:00 TAG 900228000123456" and rows[1].X1 is None


def test_list_files_recurses_and_filters(spark, tmp_path):
    (tmp_path / "2024" / "101").mkdir(parents=True)
    (tmp_path / "2024" / "101" / "upstream.JPG").write_bytes(b"x" * 2048)
    (tmp_path / "2024" / "101" / "notes.txt").write_bytes(b"y" * 10)
    (tmp_path / "top.jpg").write_bytes(b"z" * (1024 * 1024))
    df = list_files(spark, str(tmp_path), r"(?i)\.jpg$")
    got = sorted((r.relative_path, r.folder, r.name, r.size_bytes, r.size_mb) for r in df.collect())
    assert got == [("2024/101/upstream.JPG", "2024/101", "upstream.JPG", 2048, 2048 / 1024 / 1024), ("top.jpg", "", "top.jpg", 1048576, 1.0)]


def test_reader_logs_are_numbered_before_parsing(spark, tmp_path):
    # Made-up reader logs: irregular spacing, a tab, a note line, a final line break.
    (tmp_path / "tags_2024_a.txt").write_text(
        "01/06/2024 10:00:00 TAG 900228000000001\nreader battery low\n02/06/2023 11:00:00\tTAG   900228000000002\n"
    )
    (tmp_path / "tags_2024_b.txt").write_text("03/06/2024 09:30:00  TAG 900228000000003")
    df = parse_tag_lines(read_reader_logs(spark, str(tmp_path)))
    got = sorted(((r.log_name, r.line_no, r.tag_id) for r in df.collect()), key=lambda t: t[:2])
    assert got == [
        ("tags_2024_a", 1, "900228000000001"),
        ("tags_2024_a", 2, None),
        ("tags_2024_a", 3, "900228000000002"),
        ("tags_2024_b", 1, "900228000000003"),
    ]


def test_flatten_asset_catalog(spark, tmp_path):
    base = "https://images.example.org/"
    # Made-up item collection with an orthophoto, an elevation model and a feature without an image.
    items = {
        "type": "FeatureCollection",
        "features": [
            {"assets": {"image": {"href": base + "north/BULK/2024/site1/ortho.tif"}}},
            {"assets": {"image": {"href": base + "north/BULK/2024/site1/dsm.tif"}}},
            {"assets": {"image": {"href": base + "south/MORR/2023/site9/ortho.tif"}}},
            {"assets": {"thumbnail": {"href": base + "x.png"}}},
        ],
    }
    p = tmp_path / "items.json"
    p.write_text(json.dumps(items))
    df = flatten_asset_catalog(spark, str(p), base, "https://viewer.example.org/?cog=", region="north")
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        ("north", "BULK", "2024", "site1", "-", base + "north/BULK/2024/site1/dsm.tif"),
        (
            "north", "BULK", "2024", "site1",
            "https://viewer.example.org/?cog=" + base + "north/BULK/2024/site1/ortho.tif",
            base + "north/BULK/2024/site1/ortho.tif",
        ),
    ]
