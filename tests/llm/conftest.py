"""Fixtures for the vocabulary files and the reference tokenizers that our tokenizer must match."""

import base64
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from farmcredit.llm.jobs import MULTILINGUAL_VOCABULARY, TRAINING_VOCABULARY
from farmcredit.llm.tokenizer.pretokens import SPLIT_PATTERN
from farmcredit.llm.tokenizer.vocabulary import vocabulary_path


@pytest.fixture(scope="session")
def rank_file():
    return vocabulary_path(MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="session")
def json_file():
    return vocabulary_path(TRAINING_VOCABULARY)


@pytest.fixture(scope="session")
def ids_by_ranks(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="session")
def ids_by_json(json_file):
    tokenizer = Tokenizer.from_file(json_file)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
