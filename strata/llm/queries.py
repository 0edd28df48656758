"""The corpus operators applied to a folder of tables: documents, labels, benchmark, pages, embeddings.

Each function takes the session and the folder, works on whole tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import alignment, bpe, decontamination, near_duplicates, neighbours, packing, quality_rules, ranked_search, secrets, sharding, token_counts, token_files
from strata.llm.html_text import extract_text
from strata.llm.spans import match_spans, spelled
from strata.llm.storage import shared_folder

#: A text is good from this score on.
GOOD = 0.3
SHARDS = 40
#: Ends each document in the token files.
END_ID = 2
#: Ends each document in the packed sequences.
PACKED_END_ID = 1
#: Personal data that redaction replaces: mail addresses and card numbers.
PERSONAL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|(?<![0-9])[0-9]{13,16}(?![0-9])"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary in ``folder`` or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are kept for judging the classifier."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_rules.RuleModel:
    """Rules fitted on the labels that are not held out."""
    return quality_rules.fit_rules(quality_rules.training_rows(docs, labels.where(~held_out()), "quality"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the chance that its text is good, and whether it counts as good."""
    docs = _read(spark, folder, "documents")
    scored = quality_rules.score_quality(docs.select("doc_id", "text"), quality_model(docs, _read(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _read(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the secrets found in its text, with counts of the known formats."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.character_ratios(secrets.labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spelled(F.col("base_spans")), 256).alias("base_sha256"), spelled(F.col("secret_spans")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, words and rows, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    words = F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1
    sizes = {"size": F.octet_length(text) + 16, "words": words, "rows": F.lit(1), "text_crc32": F.crc32(text)}
    placed = sharding.assign_shards(docs, SHARDS, sizes, text, balanced=("size", "words", "rows"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_text(_read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the group of near copies it belongs to, and whether it stays for the group."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"))


def encoded_and_decoded(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    definition = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer))
    coded = bpe.encode_texts(_read(spark, folder, "documents").select("doc_id", "text"), definition).select("doc_id", "token_ids")
    digests = coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return bpe.decode_ids(digests, definition).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts_after_redaction(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document its tokens before and after personal data is replaced, and the characters that had
    to be encoded again for that."""
    definition = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer))
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, definition).withColumnRenamed("n_tokens", "tokens_before")
    found = F.transform(match_spans(F.col("text"), PERSONAL, "personal"), lambda s: F.struct(s["start"], s["end"], F.lit("[redacted]").alias("text")))
    edited = token_counts.apply_edits(counted.withColumn("edits", found), definition)
    return edited.select("doc_id", F.col("tokens_before").alias("n_tokens"), F.size(F.coalesce("edits", F.array())).cast("long").alias("n_edits"),
                         F.col("n_tokens").alias("n_tokens_after"), "n_encoded")


def token_stream(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's ids begin in the token files of the corpus, how many, and their checksum."""
    path = shared_folder(spark)
    definition = bpe.read_json(tokenizer_file("byte_bpe_50k.json", tokenizer), added_tokens=True)
    token_files.write_token_files(_read(spark, folder, "documents"), definition, path, END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words covered by benchmark passages, and the items they come from."""
    found = decontamination.find_passages(_read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("hit_items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", decontamination.n_hit().alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return ranked_search.best_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of a document lies in training sequences of 2048 ids, with its ids' checksum."""
    definition = packing.read_word_tokenizer(tokenizer_file("word_bpe_49k.json", tokenizer))
    packed = packing.pack_sequences(_read(spark, folder, "documents"), definition, PACKED_END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def linked_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document how the tokens of two tokenizers correspond, and how usual their links are."""
    definition = bpe.read_json(tokenizer_file("byte_bpe_50k.json", tokenizer))
    with open(tokenizer_file("piece_bpe_32k.model", tokenizer), "rb") as f:
        aligned = alignment.align_tokenizers(_read(spark, folder, "documents"), definition, f.read())
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
