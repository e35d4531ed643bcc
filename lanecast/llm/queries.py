"""Corpus queries taking `(spark, tables)`, where `tables` is a folder with `documents`, `labels` and `benchmark`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm import mixing
from lanecast.llm.decontamination import flag_contamination
from lanecast.llm.language import identify_languages
from lanecast.llm.near_duplicates import near_duplicates
from lanecast.llm.ngram_model import fit_ngrams
from lanecast.llm.quality import fit_quality
from lanecast.llm.repeats import remove_repeats
from lanecast.llm.secret_scan import BASE_RULES, scan_secrets
from lanecast.llm.token_counts import length_histogram, length_profile
from lanecast.llm.token_shards import read_documents, write_token_shards
from lanecast.llm.tokenizer import token_count
from lanecast.sources.files import checkpoint_to_shared_folder, new_workspace

# Dropping a good document is worse than keeping a bad one, so the threshold is well below 0.5.
MIN_QUALITY = 0.3
# Target token proportions. Lower-resource languages are upweighted relative to a web crawl.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}
# All sources are weighted equally, regardless of their size.
SOURCE_WEIGHTS = {f"src{number}": 0.05 for number in range(20)}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the named Parquet table from the `tables` folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def token_length_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per token length, with its quantile and the tokens retained at that context limit."""
    return length_profile(length_histogram(read_table(spark, tables, "documents")))


def repeated_text_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and return per-document statistics and a hash of the remaining text.

    Repeated passages of over 50 words are also reported, since many are under 400 bytes and so are not removed.
    """
    passage_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(
        read_table(spark, tables, "documents"), min_bytes=400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeats"),
        passage_bytes.alias("n_passage_bytes"),
        (F.size("passages") > 0).alias("has_repeated_passage"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, and report the matching items."""
    return flag_contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's cluster at 85% Jaccard similarity of five-word shingles, and whether it is kept."""
    return near_duplicates(read_table(spark, tables, "documents"), min_percent=85)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score and predicted label. A fifth of the ids are held out for evaluation."""
    docs = read_table(spark, tables, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_quality(docs, read_table(spark, tables, "labels").filter(~is_held_out))
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score(docs).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def token_stream_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to token shards, then read them back and return each one's location and checksum."""
    return build_token_index(
        read_table(spark, tables, "documents"), new_workspace(spark, "token-shards")
    )


def build_token_index(docs: DataFrame, path: str) -> DataFrame:
    """Write `docs` to new token shards at `path` and return their index, as in `token_stream_index`."""
    write_token_shards(docs, path)
    return (
        read_documents(docs.sparkSession, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def secret_findings(
    spark: SparkSession, tables: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's finding count per base rule, a hash of those findings, and the spans from all rules.

    Reuse a `ledger` to scan incrementally. By default a new one is created.
    """
    scan_results = scan_secrets(
        read_table(spark, tables, "documents"),
        ledger or new_workspace(spark, "secret-ledger"),
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding["kind"], finding["start"], finding["end"]
                ),
            ),
            ",",
        )

    return scan_results.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def language_mixtures(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's primary language and mixture. A quarter of the ids are held out for evaluation."""
    docs = read_table(spark, tables, "documents")
    is_held_out = _in_fold(2, of=4)
    prediction = identify_languages(docs, fit_ngrams(docs.filter(~is_held_out), "lang"))
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.mixture",
    )


def corpus_divisions(docs: DataFrame) -> dict[str, mixing.DomainGrouping]:
    """Build the language and source groupings with their target weights."""
    return {
        "lang": mixing.grouping_from_model(
            docs, fit_ngrams(docs, "lang"), LANGUAGE_WEIGHTS
        ),
        "source": mixing.grouping_from_column(docs, "source", SOURCE_WEIGHTS),
    }


def domain_sampling_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count, language `posteriors`, sampling `rate` and number of sampled `copies`.

    The rates are fitted jointly to the source and language weights.
    """
    docs = read_table(spark, tables, "documents")
    groupings = corpus_divisions(docs)
    n_tokens = token_count(docs).alias("n_tokens")
    posteriors = mixing.joint_posteriors(groupings).alias("posteriors")
    memberships = checkpoint_to_shared_folder(
        docs.select(
            "doc_id", "source", n_tokens, posteriors, mixing.draw(docs).alias("draw")
        )
    )
    mixture = mixing.fit_joint_mixture(memberships, groupings)
    languages = F.lit(list(groupings["lang"].labels)).cast("array<string>")
    return memberships.withColumn(
        "rate", mixture.rate(memberships, memberships["posteriors"])
    ).select(
        "doc_id",
        "source",
        "n_tokens",
        F.map_from_arrays(languages, F.slice("posteriors", 1, F.size(languages))).alias(
            "posteriors"
        ),
        "rate",
        F.floor(F.col("rate") + F.col("draw")).alias("copies"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold, where `of` is the fold count. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
