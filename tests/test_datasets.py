"""Readers of labelled samples. The texts are made up to hold what delimited files find hard."""

import csv
import os
import random
import tempfile

import pytest

from learnlytics.sources.datasets import read_labeled_csv, read_labeled_files, read_records


def write_csv(path, rows, **options):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, **options).writerows(rows)


def as_rows(found):
    return sorted((tuple(r.features), r.target) for r in found.collect())


@pytest.mark.parametrize("block", ["200b", "128m"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_survive_whatever_the_blocks(spark, block, ending):
    rng = random.Random(4)
    hard = ["", " ", 'say "hi"', "a,b", "line\nbreak", "\n\n", '"', '""\n",', "é中😀 ", "\r", "x" * 100, "plain", "\\", "'"]
    rows = [[rng.choice(hard) for _ in range(4)] + ["further"] for _ in range(120)] + [["same"] * 5] * 3
    folder = tempfile.mkdtemp(prefix="records-")
    head = ["a\nb", "b", "c", "target", "x"]
    write_csv(f"{folder}/one.csv", [head, *rows[:60]], lineterminator=ending)
    write_csv(f"{folder}/two.csv", [head, *rows[60:]], lineterminator=ending, quoting=csv.QUOTE_ALL)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        assert as_rows(read_labeled_csv(spark, folder, 3)) == sorted((tuple(r[:3]), r[3]) for r in rows)
        assert read_records(spark, folder).filter("header").count() == 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_fields_by_position(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fields-"), "s.csv")
    write_csv(path, [["1", "", "yes", "more"], ["2", "3", "", ""]], delimiter=";")
    assert as_rows(read_labeled_csv(spark, path, 2, header=False, sep=";")) == [(("1", ""), "yes"), (("2", "3"), "")]
    assert as_rows(read_labeled_csv(spark, path, 2, sep=";")) == [(("2", "3"), "")]
    with pytest.raises(Exception, match="expected at least 5 fields"):
        read_labeled_csv(spark, path, 4, header=False, sep=";").collect()


def test_files_are_labelled_by_their_folder(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="files-"), "all my files")
    texts = {"spam/a.txt": "buy now\r\n\n", "a b/50%25+e.txt": "", "ham/b.txt": " é中 😀 ", "ham/deep/c.txt": "no sample", "d.txt": "no sample"}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)
    found = {f"{r.label}/{r.file}": r.text for r in read_labeled_files(spark, root + "/").collect()}
    assert found == {name: text for name, text in texts.items() if text != "no sample"}
