"""Delimited readers on small files written here, including awkward quoting."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import types as T

from cyclekit.sources.delimited import has_line_breaks_in_fields, read_delimited, read_delimited_files

SCHEMA = T.StructType([
    T.StructField("station_id", T.IntegerType()), T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
])


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(text)


def test_quoting_nulls_and_white_space_survive(spark):
    # station rows made up for the test, with awkward quoting, blanks and accents
    folder = tempfile.mkdtemp(prefix="cyclekit-csv-")
    _write(folder, "stations.csv",
           'station_id;station_name;latitude\n'
           '1;"Quay; north ""new"" gate";51.5\n'
           '2; Trailing space ;\n'
           '3;"Line one\nline two";-0.25\n'
           ';Ünïcode Straße;51.25\n')
    got = Counter(tuple(r) for r in read_delimited(spark, folder, SCHEMA, sep=";").collect())
    assert got == Counter([(1, 'Quay; north "new" gate', 51.5), (2, " Trailing space ", None),
                           (3, "Line one\nline two", -0.25), (None, "Ünïcode Straße", 51.25)])


def test_folder_of_files_each_with_header(spark):
    folder = tempfile.mkdtemp(prefix="cyclekit-csv-")
    _write(folder, "a.csv", "station_id,station_name,latitude\n1,a,1.0\n1,a,1.0\n")
    _write(folder, "b.csv", "station_id,station_name,latitude\n2,b,2.0\n")
    _write(folder, "c.csv", "station_id,station_name,latitude\n")
    got = Counter(tuple(r) for r in read_delimited_files(spark, folder, SCHEMA, sep=",").collect())
    assert got == Counter([(1, "a", 1.0), (1, "a", 1.0), (2, "b", 2.0)])


def test_reordered_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="cyclekit-csv-")
    _write(folder, "a.csv", "station_id,station_name,latitude\n1,a,1.0\n")
    _write(folder, "b.csv", "station_name,station_id,latitude\nb,2,2.0\n")
    with pytest.raises(Exception):
        read_delimited_files(spark, folder, SCHEMA, sep=",").collect()


def test_malformed_value_fails_instead_of_vanishing(spark):
    folder = tempfile.mkdtemp(prefix="cyclekit-csv-")
    _write(folder, "a.csv", "station_id,station_name,latitude\nx1,a,1.0\n")
    with pytest.raises(Exception):
        read_delimited_files(spark, folder, SCHEMA, sep=",").collect()


def test_a_large_file_is_read_in_several_tasks(spark):
    # station rows made up for the test
    rows = [f'{i},"a, ""{i}""",{i}.5' for i in range(5000)]
    folder, broken = (tempfile.mkdtemp(prefix="cyclekit-csv-") for _ in range(2))
    _write(folder, "a.csv", "station_id,station_name,latitude\n" + "\n".join(rows))
    _write(broken, "a.csv", "station_id,station_name,latitude\n" + "\n".join([*rows, '7,"two\nlines",1']))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        whole, single = (read_delimited_files(spark, path, SCHEMA) for path in (folder, broken))
        assert whole.rdd.getNumPartitions() > 3 and single.rdd.getNumPartitions() == 1
        assert Counter(map(tuple, whole.collect())) == Counter((i, f'a, "{i}"', i + 0.5) for i in range(5000))
        assert single.count() == 5001 and single.where("station_name = 'two\nlines'").count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("text,breaks", [('a;b\né"" 中;"x"\n', False), ('a;b\n"é 中\nß";x\n', True), ("a;b\n", False)])
def test_line_breaks_in_fields_are_found_beside_longer_characters(spark, tmp_path, text, breaks):
    (tmp_path / "made_up.csv").write_text(text, encoding="utf-8")
    assert has_line_breaks_in_fields(spark, str(tmp_path)) == breaks
