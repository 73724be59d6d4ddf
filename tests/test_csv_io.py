"""CSV readers: the classic single-line dialect and the exact round trip."""

from pyspark.sql import functions as F

from sentikit.sources.csv_files import file_lines, read_csv_files


def test_one_file_read_by_several_tasks_equals_sparks_reader(spark, scratch):
    # Made-up records with quoted line breaks, doubled quotes, short rows and blank lines.
    kinds = ['"multi {i}\r\nline ""q""\n\nend, {i}",positive', "plain {i},negative", "short {i}", '"",{i}', "", 'Café {i}," x "']
    text = "Review,Sentiment\n" + "\n".join(kinds[i % 6].format(i=i) for i in range(3000)) + "\n"
    with open(f"{scratch}/in.csv", "w", newline="") as fh:
        fh.write(text)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "9000")
    try:
        assert spark.read.text(f"{scratch}/in.csv").select(F.spark_partition_id()).distinct().count() > 5
        lines = file_lines(spark, f"{scratch}/in.csv").orderBy("line_no").collect()
        got = read_csv_files(spark, f"{scratch}/in.csv", block_lines=500)
        got_rows = sorted(map(repr, got.collect()))
    finally:
        spark.conf.set(size, before)
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    assert "\n".join(r["line"] for r in lines) + "\n" == text
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    assert got.columns == ["Review", "Sentiment"]
    assert got_rows == sorted(map(repr, reader.csv(f"{scratch}/in.csv").collect()))


def test_csv_files_are_matched_by_column_name(spark, scratch):
    # Made-up files whose headers differ in order, case and columns.
    for name, text in {"a": "id,Review,\n1,x,y,z\n", "b": "review,other\nb,2\n", "c": "", "d": "REVIEW,id,id\n"}.items():
        with open(f"{scratch}/{name}.csv", "w") as fh:
            fh.write(text)
    got = read_csv_files(spark, scratch, ["id", "review"])
    assert sorted(map(tuple, got.collect()), key=repr) == [("1", "x"), (None, "b")]
    assert read_csv_files(spark, f"{scratch}/a.csv").columns == ["id", "Review"]
    assert read_csv_files(spark, f"{scratch}/d.csv").columns == ["REVIEW", "id"]
    assert read_csv_files(spark, f"{scratch}/c.csv").collect() == []
