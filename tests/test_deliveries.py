"""Loading CSV deliveries. The files are made up for the tests, faults included."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortspark.sources.deliveries import load_delivery, loaded_tables
from cohortspark.sources.schemas import SOURCE_TABLES, raw_schema
from cohortspark.sources.tables import MissingTableError


def write(folder, file_name, rows=(), table=None, columns=None):
    columns = columns or raw_schema(table or file_name.split(".")[0].removesuffix("_corrupted")).names
    cells = [",".join(str(row.get(c, "")) for c in columns) for row in rows]
    (folder / file_name).write_text("\n".join([",".join(columns), *cells]) + "\n", encoding="utf-8", newline="")


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    for name in SOURCE_TABLES:
        write(folder, f"{name}.csv")
    return folder


def report(df):
    return {(r.table_name, r.column_name): tuple(r[2:]) for r in df.collect()}


def test_values_are_typed_and_unreadable_ones_counted(spark, delivery, tmp_path):
    write(delivery, "children_births.csv", [
        {"child_id": "c1", "birth_date": "2001-02-29", "birth_order": "3.0", "multiple_birth": "True",
         "child_sex_recorded": '" She said ""a,\nb"" "', "record_created_at": "2001-03-01T10:00:00.123456Z"},
        {"child_id": "c2", "birth_date": "2001-02-28", "birth_order": "3.5", "multiple_birth": "maybe", "child_sex_recorded": " "},
        {"child_id": "c2", "birth_date": "1/2/2001", "birth_order": "NaN", "child_sex_recorded": "NaN", "birthweight_g": " "}])
    found = report(load_delivery(spark, str(delivery), str(tmp_path / "out")))
    at = lambda c: found["children_births", c]
    assert len(found) == sum(len(raw_schema(t)) for t in SOURCE_TABLES)
    assert at("child_id") == ("children_births.csv", 3, 3, 0)
    assert at("birth_date") == ("children_births.csv", 3, 3, 2)
    assert at("birth_order") == ("children_births.csv", 3, 2, 1)
    assert at("multiple_birth") == ("children_births.csv", 3, 2, 1)
    assert at("child_sex_recorded") == ("children_births.csv", 3, 3, 0)
    assert at("birthweight_g") == ("children_births.csv", 3, 1, 1)
    assert at("mother_id") == ("children_births.csv", 3, 0, 0)
    assert found["families", "family_id"] == ("families.csv", 0, 0, 0)
    children = loaded_tables(spark, str(tmp_path / "out"))["children_births"]
    assert children.schema == raw_schema("children_births")
    first = children.where("child_id = 'c1'").first()
    assert (first.birth_date, first.birth_order, first.multiple_birth) == ("2001-02-29", 3, True)
    assert first.child_sex_recorded == ' She said "a,\nb" '
    assert children.selectExpr("max(unix_micros(record_created_at))").first()[0] == int(
        dt.datetime(2001, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 123456


def test_columns_are_found_by_name(spark, delivery, tmp_path):
    columns = ["extra", *reversed(raw_schema("families").names)]
    write(delivery, "families.csv", [{"family_id": "f1", "extra": "x", "region_code": "REGION_A"}], columns=columns)
    load_delivery(spark, str(delivery), str(tmp_path / "out"))
    row = loaded_tables(spark, str(tmp_path / "out"))["families"].first()
    assert (row.family_id, row.region_code) == ("f1", "REGION_A")
    write(delivery, "families.csv", columns=["family_id"])
    with pytest.raises(ValueError, match="region_code"):
        load_delivery(spark, str(delivery), str(tmp_path / "out"))


def test_plain_and_corrupted_copies(spark, delivery, tmp_path):
    out = str(tmp_path / "out")
    write(delivery, "parents_corrupted.csv", [{"parent_id": "p"}])
    file_of = lambda found: found["parents", "parent_id"][:2]
    assert file_of(report(load_delivery(spark, str(delivery), out))) == ("parents.csv", 0)
    with pytest.raises(MissingTableError, match="families_corrupted.csv"):
        load_delivery(spark, str(delivery), out, corrupted=True)
    for name in SOURCE_TABLES:
        if name != "parents":
            (delivery / f"{name}_corrupted.csv").write_bytes((delivery / f"{name}.csv").read_bytes())
    assert file_of(report(load_delivery(spark, str(delivery), out, corrupted=True))) == ("parents_corrupted.csv", 1)
    (delivery / "parents.csv").rename(tmp_path / "elsewhere.csv")
    assert file_of(report(load_delivery(spark, str(delivery), out))) == ("parents_corrupted.csv", 1)
    with pytest.raises(MissingTableError, match="parents.csv"):
        load_delivery(spark, str(delivery), out, corrupted=False)
