"""Predefined plans: functions of ``(spark, folder)`` that apply one operator to a whole corpus."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.llm import alignment, classifier, pieces, warc_reader, whitening
from tideload.llm.embeddings import near_duplicates
from tideload.llm.jaccard import JaccardJoin
from tideload.llm.language_model import score_texts
from tideload.llm.line_rules import clean_lines
from tideload.llm.mixing import round_robin_weights, mix_sources
from tideload.llm.substrings import remove_repeats
from tideload.llm.warc_writer import write_packages
from tideload.llm.words import with_word_count
from tideload.operators.joins import store
from tideload.session import make_scratch_path, run_concurrently

SOURCE_WEIGHTS = (5, 2, 1)
FOLDS = 5
QUALITY_THRESHOLD = 0.3
GRID_STEPS = 256
COMPONENTS = 4
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", pieces.DEFAULT_MODEL)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's connected component and links at Jaccard >= 0.85 on 4-word shingles."""
    return JaccardJoin(_read_texts(spark, folder), width=4, threshold=0.85).components()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return pieces.encode(_read_texts(spark, folder), verify=True).drop("text")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find each embedding's links, connected component and keep flag at cosine similarity >= 0.9."""
    return near_duplicates(read_table(spark, folder, "embeddings"), threshold=0.9)


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove low-quality lines from each document and flag whether enough remains to keep it."""
    return clean_lines(_read_texts(spark, folder)).drop("text")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on an 80% split."""
    return score_texts(_read_texts(spark, folder), held_out=_fold_id() == 1)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    doc_sizes = store(with_word_count(docs, "size").drop("text")).rows
    return mix_sources(doc_sizes, round_robin_weights(SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "rate",
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages from each document and report their positions."""
    cleaned = remove_repeats(_read_texts(spark, folder)).drop("text")
    return cleaned.withColumnRenamed("clean_text", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    features = store(
        classifier.with_text_statistics(_read_texts(spark, folder)).drop("text")
    ).rows
    labels = (
        read_table(spark, folder, "labels")
        .select("doc_id", "quality")
        .filter(_fold_id() != 0)
    )
    model = classifier.fit(features.join(labels, "doc_id"), label="quality")
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(features).select(
        "doc_id",
        (_fold_id() == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Project each embedding onto the top four principal components, one row per component.

    Vectors are first quantised by rounding down, and PCA is fitted on the distinct quantised
    vectors. ``deviation`` is ``n`` squared times a vector's squared distance from their mean, as an
    exact integer, or null on bigint overflow. Null vectors and vectors with null or non-finite
    elements are dropped. Vectors not of the most common length get null per-vector outputs.
    """
    embedding = F.col("embedding").cast("array<double>")
    finite = read_table(spark, folder, "embeddings").filter(
        F.forall(embedding, lambda c: c * 0 == 0)
    )
    quantised = finite.select(
        "vec_id", F.transform(embedding, lambda c: F.floor(GRID_STEPS * c))
    )
    quantised = quantised.toDF("vec_id", "x")
    distinct = store(
        quantised.select("x").distinct(), dimension=whitening.most_common_length("x")
    )
    dimension = distinct.metrics["dimension"] or 1
    points = distinct.rows.filter(F.array_size("x") == dimension)

    by_position = points.select(F.posexplode("x")).groupBy("pos")
    model, sums = run_concurrently(
        spark,
        lambda: whitening.fit(points, COMPONENTS, "x", dimension),
        by_position.agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect,
    )
    deviation = _exact_squared_deviation(
        "x", model.count, [int(total) for _, total in sorted(sums)]
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    whitened = model.transform(quantised.withColumn("deviation", deviation), "x")
    return whitened.select(
        "*", F.posexplode(explained).alias("rank", "explained")
    ).select(
        "vec_id",
        (F.col("rank") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        F.get("whitened", "rank").alias("whitened"),
        "explained",
        F.lit(model.identity_error(points, "x")).alias("identity_error"),
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score its links by corpus frequency."""
    count_columns = ["n_a", "n_b", "n_groups"]
    paths = map(pieces.tokenizer_path, ALIGNED_TOKENIZERS)
    aligned = alignment.align_tokens(
        _read_texts(spark, folder), *paths, outputs=[*count_columns, "links", "groups"]
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    doc_links = store(
        aligned.select("doc_id", *count_columns, "links", digest.alias("groups_sha256"))
    ).rows
    scored = alignment.score_links(doc_links, alignment.count_links(doc_links))
    return scored.select(
        "doc_id", *count_columns, *alignment.LINK_SCORES_SCHEMA.names, "groups_sha256"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC packages and read back each record's type, payload size and digest."""
    packages = write_packages(
        read_table(spark, folder, "pages"), make_scratch_path(spark, "archives")
    )
    records = warc_reader.read_records(warc_reader.read_index(packages))
    page_id = warc_reader.get_header("WARC-Page-ID").cast("bigint")
    record_metadata = records.select(
        page_id.alias("page_id"),
        page_id.alias("response_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    response_columns = "payload_bytes", "payload_digest", "response_id"
    return warc_reader.resolve_revisits(
        store(record_metadata).rows, *response_columns
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_id, NULL) AS refers_to",
    )


def _exact_squared_deviation(vector: str, count: int, sums: list[int]) -> Column:
    """Sum ``(count * element - sum) ** 2``; intermediate values overflow only if the result does."""
    means = json.dumps([divmod(total, count) for total in sums])

    def centre_and_scale(element: Column, mean: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(F.try_subtract(element, mean[0]), F.lit(count)), mean[1]
        )

    deviations = F.zip_with(
        vector, F.from_json(F.lit(means), "array<array<bigint>>"), centre_and_scale
    )
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        deviations, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _fold_id() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS
