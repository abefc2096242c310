"""Round trips through the JSON document and CSV town readers."""

import os
import tempfile

from pyspark.sql import functions as F

from lampyris.operators.ingest import flatten_documents
from lampyris.sources.documents import read_documents, read_json_documents
from lampyris.sources.towns import read_towns, read_towns_csv
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()),
                  key=repr)


def test_json_documents_flatten_like_the_table(spark):
    docs = read_documents(spark, data_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="json-docs-")
    docs.select("doc_id", "UrbanDataset").write.mode("overwrite").json(os.path.join(folder, "docs"))
    with open(os.path.join(folder, "docs", "broken.json"), "w") as f:
        f.write('{"UrbanDataset": {"values": {"line": [\n')  # a cut-off line, made up for the test
    from_json = read_json_documents(spark, os.path.join(folder, "docs"))
    key = F.monotonically_increasing_id()
    a = flatten_documents(from_json.withColumn("doc_id", key)).drop("doc_id")
    b = flatten_documents(docs).drop("doc_id")
    assert _rows(a.drop("line_no")) == _rows(b.drop("line_no"))


def test_towns_csv_keeps_leading_zeros(spark):
    towns = read_towns(spark, data_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="towns-csv-")
    path = os.path.join(folder, "towns")
    (towns.drop("istat_code").write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_towns_csv(spark, path)
    assert back.columns == towns.columns
    assert _rows(back) == _rows(towns)


def test_towns_csv_with_only_two_columns(spark):
    folder = tempfile.mkdtemp(prefix="towns-csv-")
    path = os.path.join(folder, "towns.csv")
    with open(path, "w") as f:
        f.write("istat,population\n001272,100\n002001,200\n003001,0\n12a,5\n")
    got = {r["istat"]: (r["istat_code"], r["population"]) for r in read_towns_csv(spark, path).collect()}
    assert got == {"001272": (1272, 100), "002001": (2001, 200), "003001": (3001, 0), "12a": (None, 5)}
