"""Byte-level BPE vocabularies, read from ``.tiktoken`` rank files or from ``tokenizers`` JSON."""

import base64
import json
import os
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from farmcredit.llm.arrays.ragged import (
    to_arrow_lists,
    lengths_to_offsets,
    to_arrow_binary,
    ranges,
    from_arrow_binary,
)
from farmcredit.llm.corpus import prepare_workers
from farmcredit.llm.tokenizer.merging import MergeRules
from farmcredit.llm.tokenizer.pretokens import (
    build_character_classes,
    classify_bytes,
    find_pretoken_boundaries,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Lookup tables and merge rules for encoding and decoding.

    ``tokens`` maps each id to its bytes, and ``byte_ids`` maps each single byte to its id. A pre-token
    that matches a token in ``whole_ids`` is encoded as that id without merging. The ``reserved`` special
    tokens are always split into their own pre-tokens.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    rules: MergeRules
    classes: np.ndarray
    whole_ids: np.ndarray
    reserved: tuple[bytes, ...] = ()

    def _reserved_spans(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        content = data.tobytes()
        present_tokens = sorted(
            (token for token in self.reserved if token in content),
            key=len,
            reverse=True,
        )
        if not present_tokens:
            return np.empty((0, 2), np.int64)
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        text_ranges = zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
        spans = [
            match.span()
            for start, end in text_ranges
            for match in pattern.finditer(content, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts, and each text's offset into them."""
        data, text_offsets = from_arrow_binary(texts)
        starts, ends = self._reserved_spans(data, text_offsets).T
        is_split = find_pretoken_boundaries(
            data,
            np.concatenate([text_offsets, starts, ends]),
            classify_bytes(data, self.classes),
        )
        is_split[ranges(starts + 1, ends - starts - 1)] = False
        split_offsets = np.flatnonzero(is_split)
        return to_arrow_binary(
            data, split_offsets
        ).dictionary_encode(), np.searchsorted(split_offsets, text_offsets)

    def merge(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each pre-token as a ragged array."""
        data, offsets = from_arrow_binary(pretokens)
        match_idx = (
            pc.index_in(pretokens, self.tokens.take(self.whole_ids))
            .fill_null(-1)
            .to_numpy()
        )
        lengths = np.where(match_idx >= 0, 1, np.diff(offsets))
        symbols = self.byte_ids[data[ranges(offsets[:-1], lengths)]]
        offsets = lengths_to_offsets(lengths)
        symbols[offsets[:-1][match_idx >= 0]] = self.whole_ids[
            match_idx[match_idx >= 0]
        ]
        return self.rules.apply(symbols, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array. Each distinct pre-token is merged once."""
        pretokens, text_offsets = self.split(texts)
        ids = to_arrow_lists(*self.merge(pretokens.dictionary)).take(pretokens.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )


def _tiktoken_matching(pattern: str, text: str) -> str:
    import tiktoken

    single_bytes = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes",
        pat_str=f"{pattern}{{1,16}}",
        mergeable_ranks=single_bytes,
        special_tokens={},
    )
    return bytes(encoding.encode_ordinary(text)).decode()


def _tokenizers_matching(pattern: str, text: str) -> str:
    from tokenizers import Regex, normalizers

    return normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(text)


def _build_token_tables(token_to_id: dict[bytes, int]) -> tuple[pa.Array, np.ndarray]:
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    tokens = pa.array(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
        pa.binary(),
    )
    return tokens, np.array(
        [token_to_id[bytes([byte])] for byte in range(256)], np.int32
    )


def _from_ranks(content: bytes) -> Vocabulary:
    """Parse a tiktoken rank file. Two tokens can merge if their concatenation is a token, whose id is the rank."""
    lines = (line.split() for line in content.splitlines() if line)
    token_to_id = {base64.b64decode(token): int(rank) for token, rank in lines}
    pair_ranks = {
        (token_to_id[token[:i]], token_to_id[token[i:]]): rank
        for token, rank in token_to_id.items()
        for i in range(1, len(token))
        if token[:i] in token_to_id and token[i:] in token_to_id
    }
    rules = MergeRules(
        list(pair_ranks),
        list(pair_ranks.values()),
        list(range(max(token_to_id.values()) + 1)),
    )
    return Vocabulary(
        *_build_token_tables(token_to_id),
        rules,
        build_character_classes(_tiktoken_matching),
        np.array(list(token_to_id.values())),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(options)
    )


def _from_json(content: bytes) -> Vocabulary:
    """Parse a ``tokenizers`` JSON file. Only the listed pairs can merge, ranked in list order."""
    config = json.loads(content)
    if not _is_plain_byte_level(config):
        raise ValueError("only byte-level BPE without normalization is supported")
    # This format maps printable bytes to themselves and the rest to code points from U+0100 onwards.
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(unprintable)}
    raw_vocab = config["model"]["vocab"]
    token_to_id = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in raw_vocab.items()
    }
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    rules = MergeRules(
        [(raw_vocab[left], raw_vocab[right]) for left, right in merges],
        list(range(len(merges))),
        [raw_vocab[left + right] for left, right in merges],
    )
    class_table = build_character_classes(_tokenizers_matching)
    added_ids = np.array(list(added_tokens.values()), np.int64)
    return Vocabulary(
        *_build_token_tables(token_to_id | added_tokens),
        rules,
        class_table,
        added_ids,
        tuple(added_tokens),
    )


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"give the folder that holds {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, file_name)


@cache
def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.json`` tokenizer or a rank file from the local filesystem."""
    return (_from_json if path.endswith(".json") else _from_ranks)(
        Path(path).read_bytes()
    )


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary so that executors don't need a copy of the file. It takes 2 to 3 MB per 50,000 ids."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(read_vocabulary(path))
