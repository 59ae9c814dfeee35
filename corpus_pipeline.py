"""Cleans a table of documents for training a language model, stage by stage."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.bpe import decode_ids, encode_texts
from transitflow.llm.decontamination import find_benchmark_copies
from transitflow.llm.near_duplicates import near_duplicates
from transitflow.llm.personal_data import find_personal_data, redact
from transitflow.llm.quality_rules import judge_measured, text_measures
from transitflow.llm.staging import staged
from transitflow.plans.tables import table_path


def free_name(name: str, docs: DataFrame) -> str:
    """`name`, with underscores before it as long as `docs` has such a column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Give each row a key of its own, as ids of documents can be null or repeated; every later read finds the same keys.

    Returns the rows and the key's name. In a table as it was read from files, the key tells the file and the row's
    place in it. Any other rows are stored with their keys.

    Stages store what they decide by key before they join it, so that a table small enough is sent to the texts.
    """
    key, file, place = (free_name(name, docs) for name in ("_row", "_file", "_place"))
    if docs._jdf.queryExecution().analyzed().children().nonEmpty() or not docs.inputFiles():
        return staged(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents"), key
    path = F.col("_metadata.file_path")
    names = sorted(row[0] for row in docs.select(path).distinct().collect())
    # As an Arrow table its size is known, so it is sent to the rows, not they to it.
    numbers = docs.sparkSession.createDataFrame(pa.table({key: pa.array(range(len(names)), pa.int64()), file: pa.array(names, pa.string())}))
    places = docs.select("*", path.alias(file), F.col("_metadata.row_index").alias(place))
    joined = places.join(numbers, file)
    return joined.select(*[places[c] for c in docs.columns], (F.shiftleft(numbers[key], 40) + places[place]).alias(key)), key


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rows, key = keyed(docs)
    measured = staged(text_measures(rows.select(key, "text")).drop("text"), "text-measures")
    kept = staged(judge_measured(measured).where("kept").select(key), "kept-rows")
    return rows.join(kept, key, "left_semi").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, nulls last."""
    rows, key = keyed(docs)
    groups = staged(near_duplicates(rows, key=key).select(key, "component_id").join(rows.select(key, "doc_id"), key), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("first")
    several = groups.groupBy("component_id").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").select("component_id", F.col(f"first.{key}").alias("kept"))
    # Far fewer rows are dropped than kept, so their keys are the smaller table to send.
    others = groups.join(staged(several, "first-rows"), "component_id").where(F.col(key) != F.col("kept")).select(key)
    return rows.join(staged(others, "other-rows"), key, "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    rows, key = keyed(docs)
    copies = find_benchmark_copies(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), key=key)
    return rows.join(staged(copies.select(key), "benchmark-copies"), key, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    rows, key = keyed(docs)
    spans = free_name("spans", docs)
    found = staged(find_personal_data(rows, key=key).where(F.size("spans") > 0).select(key, F.col("spans").alias(spans)), "personal-data")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col(spans)))
    hidden = rows.join(found, key, "left").withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(docs.columns)


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids, and check that they decode to the same texts."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


#: Each function takes (spark, docs, sf_dir); its result is stored and read as the docs of the next.
STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", hide_personal_data),
    ("token encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
