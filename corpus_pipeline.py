"""Prepare a corpus for training: documents in, packed sequences out.

Every stage takes (spark, documents, folder) and works on all that the stage before it
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelytics.llm.batches import without_ids
from hirelytics.llm.languages import UNDETERMINED, identify_languages, learn_profiles
from hirelytics.llm.near_duplicates import near_duplicate_groups
from hirelytics.llm.packing import pack_documents, read_tokenizer
from hirelytics.llm.personal_data import mask_personal_data
from hirelytics.llm.repeated_passages import remove_repeated_passages
from hirelytics.operators.ordinal import with_ordinal
from hirelytics.session import materialize
from hirelytics.sources.tables import read_table

#: Share of all shingles, in percent, that near duplicates have in common.
NEAR_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter in the text; give those without a language label
    the language that was found.  If no document has a label, none is found or given."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    found = identify_languages(rows, learn_profiles(docs)).filter(
        (F.col("lang_pred") != UNDETERMINED) | F.col("document.text").rlike(r"\p{L}"))
    known = F.nullif("lang_pred", F.lit(UNDETERMINED))
    return found.select(*[F.coalesce("document.lang", known).alias(c) if c == "lang"
                          else F.col("document")[c].alias(c) for c in docs.columns])


def one_text_for_each_id(docs: DataFrame) -> DataFrame:
    """``docs`` with each doc_id and text once.  If an id has several texts, the first one in
    order keeps it and the others get new ids, above all in use.  Only ids that recur move
    texts."""
    again = materialize(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    if again.isEmpty():
        return docs
    once = materialize(docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    first = once.groupBy("doc_id").agg(F.min("text").alias("first")).withColumnRenamed("doc_id", "own")
    split = once.join(first, F.col("doc_id") == F.col("own")).withColumn(
        "further", ~F.col("text").eqNullSafe(F.col("first"))).drop("own", "first")
    top = docs.agg(F.max("doc_id")).first()[0]
    further = with_ordinal(split.filter("further"), [F.col("doc_id").asc(), F.col("text").asc()], "n")
    return (without_ids(docs, again).unionByName(split.filter("not further").select(docs.columns))
            .unionByName(further.withColumn("doc_id", F.col("n") + top).select(docs.columns)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once."""
    docs = one_text_for_each_id(docs)
    groups = materialize(near_duplicate_groups(docs, NEAR_PERCENT))
    return without_ids(docs, groups.filter("doc_id != component_id").select("doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occur more than once.  A character that lost some of its
    bytes goes whole; a document that repeats entirely keeps an empty text."""
    cut = materialize(remove_repeated_passages(docs).select("doc_id", "text"))
    same = without_ids(docs, cut.select("doc_id"))
    rest = docs.drop("text").join(cut, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return same.unionByName(rest.select(docs.columns))


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is saved before the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
