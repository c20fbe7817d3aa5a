"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the
last return the columns of ``documents``, so a stage can be left out or rerun
from what the one before it wrote. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.llm.language import fit_language_model, held_out, identify_languages
from districtlens.llm.lines import remove_repeated_lines
from districtlens.llm.mixing import mix_sources, sized_documents
from districtlens.llm.ordering import unused_name, with_row_key
from districtlens.llm.packing import pack_documents
from districtlens.llm.simhash import near_duplicate_groups
from districtlens.operators.sizing import broadcast_if_small
from districtlens.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language was found; a missing ``lang`` takes the predicted one.

    Null texts and texts without a letter have no language and go. If no row
    has a ``lang`` to learn from, no language can be found and the result is empty.
    """
    model = fit_language_model(docs.where(~held_out()).select("doc_id", "text", "lang"))
    found, score = unused_name(docs, "found_language"), unused_name(docs, "language_score")
    kept = identify_languages(docs, model, language=found, score=score).where(F.col(found) != "und")
    return kept.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def remove_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the lines that match an earlier line; ``n_chars`` follows the text."""
    cleaned = remove_repeated_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id.

    Different texts may share an id, and each is judged by its own group. A
    row without an id stays only where no row of its group has one.
    """
    row = unused_name(docs, "row")
    keyed = with_row_key(docs, row)
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.col(row).alias("row"))
    groups = near_duplicate_groups(keyed.select(place.alias("doc_id"), "text"), shingle_words=3, radius=2)
    kept = materialize(groups.where("doc_id = component_id").groupBy(
        F.col("doc_id.doc_id").alias("kept_id"), F.col("doc_id.row").alias("kept_row")).count(), "kept-documents")
    chosen = broadcast_if_small(kept.select("kept_id", "kept_row"))
    rows = keyed.join(chosen, keyed["doc_id"].eqNullSafe(chosen["kept_id"]) & (keyed[row] == chosen["kept_row"]), "left_semi")
    if not kept.where("count > 1").isEmpty():
        rows = rows.dropDuplicates(["doc_id", row])
    return rows.select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: one and a half times the words of ``docs`` in all.

    Sources weigh 5, 2 and 1 in turn, and no document comes more than twice.
    Documents without words go. Rows without an id are taken or left together.
    """
    sizes = sized_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    taken_id, copies = unused_name(docs, "taken_id"), unused_name(docs, "copies_taken")
    taken = mix_sources(sizes, share=1.5, weights=(5, 2, 1)).where("copies > 0 and size > 0") \
        .groupBy(F.col("doc_id").alias(taken_id)).agg(F.max("copies").alias(copies))
    taken = broadcast_if_small(materialize(taken, "taken-documents"))
    repeated = docs.join(taken, docs["doc_id"].eqNullSafe(taken[taken_id])) \
        .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(unused_name(docs, "copy")))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences of up to 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("identify language", identify_language),
    ("remove repeated lines", remove_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_to_targets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each starts from a written copy of the result before it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
