"""Token counts cached by content digest, so that no text is encoded twice by the same tokenizer."""

import hashlib
import json
import os
import string
import uuid
from functools import cached_property
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm import batches
from signalbox.llm.columns import content_digest, sanitize_text
from signalbox.sources.logs import BatchLog
from signalbox.workspace import materialize_to_parquet

# Each distinct word is encoded once per slice, so larger slices avoid more repeated work.
_SLICE_BYTES = 12 << 20
_BYTES_PER_CALL = 1 << 18


class TokenCounter:
    """Counts tokens as the tokenizer's own library does, without BOS/EOS tokens, truncation or padding.

    A ``.json`` file is loaded with tokenizers and a ``.model`` file with sentencepiece. The file's contents are
    serialized with the tasks, so only the machine that submits the job needs the file.
    """

    def __init__(self, path: str):
        self._library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            Path(path).suffix
        )
        if self._library is None:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        self._definition = Path(path).read_bytes()
        self._apart = (
            _infer_token_boundaries(json.loads(self._definition))
            if self._library == "tokenizers"
            else None
        )
        library_version = f"{self._library} {version(self._library)} "
        self.version = hashlib.sha256(
            library_version.encode() + self._definition
        ).hexdigest()

    def count(self, texts: pa.Array) -> pa.Array:
        if self._apart is None:
            return pa.array(self._lengths(texts))
        words = batches.split_at_boundaries(texts, self._apart)
        totals = np.bincount(
            words.rows, self._lengths(words.vocabulary)[words.ids], len(texts)
        )
        return pa.array(totals.astype(np.int64))

    def _lengths(self, texts: pa.Array) -> np.ndarray:
        chunks = batches.slice_by_size(pc.binary_length(texts), _BYTES_PER_CALL)
        return np.fromiter(
            (
                len(ids)
                for chunk in chunks
                for ids in self._encode(texts[chunk].to_pylist())
            ),
            np.int64,
        )

    @cached_property
    def _encode(self):
        # Each task is allocated one core, so disable multithreading in both libraries.
        if self._library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(
                model_proto=self._definition, num_threads=1
            ).encode
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )


class CountCache:
    """Persistent token counts for one tokenizer version. Other versions and jobs may share the cache directory."""

    def __init__(self, spark: SparkSession, cache_dir: str, counter: TokenCounter):
        self._log = BatchLog(spark, f"{cache_dir.rstrip('/')}/{counter.version}")

    def read(self) -> DataFrame:
        """Return the cached ``digest`` and ``n_tokens`` rows. Concurrent jobs may have written duplicates."""
        return self._log.read("digest binary, n_tokens long")

    def append(self, counts: DataFrame) -> None:
        """Append ``counts`` to the cache atomically."""
        self._log.append(uuid.uuid4().hex, counts)


def count_tokens(
    documents: DataFrame, counter: TokenCounter, cache_dir: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens``, and whether the count was already ``cached``.

    Text is normalized only in ways that cannot change a count: null becomes the empty string (zero tokens), and
    malformed bytes become U+FFFD. Cache misses are deduplicated and encoded, and their counts appended to the cache.
    Texts are fetched by id, so heavily duplicated texts cause no skew. If the keys of the cache misses are small
    enough to broadcast, only those texts are shuffled. Rows with null or duplicate ids each produce an output row.
    """
    cache = CountCache(documents.sparkSession, cache_dir, counter)
    texts = documents.select("doc_id", sanitize_text().alias("text")).withColumn(
        "digest", content_digest(F.col("text"))
    )
    doc_keys = materialize_to_parquet(
        texts.select(
            "doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")
        )
    )
    digests = doc_keys.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    cached_counts = (
        cache.read().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    digests = materialize_to_parquet(
        digests.join(cached_counts, "digest", "left").withColumn(
            "cached", F.col("n_tokens").isNotNull()
        )
    )

    counts = digests.filter("cached").select("digest", "n_tokens", "cached")
    cache_misses = digests.filter(~F.col("cached")).select(
        F.struct("doc_id", "digest").alias("key")
    )
    if not cache_misses.isEmpty():
        keyed_texts = texts.select(F.struct("doc_id", "digest").alias("key"), "text")
        uncached_texts = keyed_texts.join(
            cache_misses, "key", "left_semi"
        ).dropDuplicates(["key"])
        n_tokens = batches.text_udf(counter.count, "long", _SLICE_BYTES)(F.col("text"))
        new_counts = materialize_to_parquet(
            uncached_texts.select("key.digest", n_tokens.alias("n_tokens"))
        )
        cache.append(new_counts)
        counts = counts.union(new_counts.withColumn("cached", F.lit(False)))
    return doc_keys.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _infer_token_boundaries(config: dict) -> np.ndarray | None:
    """Return a 256x256 mask of the adjacent byte pairs that always span a token boundary, or None if unknown.

    Only plain byte-level tokenizers are supported. Their pre-tokenizer ends a run of letters at any other ASCII
    character, and any run of visible characters at whitespace. Added tokens are matched before pre-tokenization,
    so byte pairs that occur inside one are never marked as boundaries.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    if config.get("normalizer") or any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    ):
        return None
    letters = list(string.ascii_letters.encode())
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[
        np.ix_(letters, [byte for byte in range(128) if byte not in letters])
    ] = True
    is_boundary[np.ix_(range(0x21, 0x7F), list(string.whitespace.encode()))] = True
    # No whitespace character ends in one of these UTF-8 continuation bytes.
    is_boundary[
        np.ix_(
            [*range(0xA1, 0xA8), *range(0xAA, 0xAF), *range(0xB0, 0xC0)],
            list(string.whitespace.encode()),
        )
    ] = True
    for token in added_tokens:
        for byte_pair in pairwise(token["content"].encode()):
            is_boundary[byte_pair] = False
    return is_boundary
