"""License template matching using compression dictionaries and word-level diffs. Runs on executors."""

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import lru_cache

import zstandard

from farmcredit.llm.license_templates import DISTINGUISHING_WORDS

_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_WORD_NORMALIZATIONS = {
    "licence": "license",
    "licenced": "licensed",
    "version": "",
    "v": "",
}
_NEGATION_PATTERN = re.compile(r"\b(not|never|no longer) (\w+ )?(under|licensed)$")


@lru_cache(maxsize=256)
def placed_words(text: str) -> tuple[tuple[str, int, int], ...]:
    """Tokenize text into ``(word, start, end)`` tuples, ignoring case, punctuation, whitespace and version format."""
    matches = (
        (match[0].lower().removesuffix(".0"), *match.span())
        for match in _WORD_PATTERN.finditer(text)
    )
    return tuple(
        (word, *span)
        for raw_word, *span in matches
        if (word := _WORD_NORMALIZATIONS.get(raw_word, raw_word))
    )


def normalize_for_compression(text: str) -> bytes:
    """Encode the normalized words of a text as padded bytes.

    Padding is needed because zstandard ignores a dictionary's last bytes and leaves a block
    uncompressed if the savings are small.
    """
    return f" {' '.join(word for word, _, _ in placed_words(text))} ".encode() + bytes(
        64
    )


def build_compressor(template: str = "") -> zstandard.ZstdCompressor:
    """Build a compressor that uses ``template`` as its raw-content dictionary.

    Entropy coding is disabled because it adds too much noise to detect short license notices.
    """
    dictionary = zstandard.ZstdCompressionDict(
        normalize_for_compression(template), zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        window_log=14,
        hash_log=12,
        min_match=6,
        target_length=1,
        strategy=zstandard.STRATEGY_FAST,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _best_match_run(matches: Sequence[Match]) -> Sequence[Match]:
    """Return the highest-scoring contiguous run of matches, at +1 per matched word and -0.5 per word in a gap."""
    best_run = matches[:0]
    best_score = 0
    start = 0
    score = 0
    for i, match in enumerate(matches):
        gap_penalty = (match.a - matches[i - 1].a - matches[i - 1].size) / 2 if i else 0
        start, score = (
            (start, score - gap_penalty + match.size)
            if score >= gap_penalty
            else (i, match.size)
        )
        if score >= best_score:
            best_run = matches[start : i + 1]
            best_score = score
    return best_run


def find_template_matches(
    block: str, template: str, min_similarity: float
) -> Iterator[dict]:
    """Yield each fuzzy match of ``template`` in ``block``, with its span, similarity and word differences.

    Similarity is the fraction of template words matched; an added word weighs a third as much as a missing one.
    Matches that are negated or whose differences suggest another license are skipped.
    """
    template_words = [word for word, _, _ in placed_words(template)]
    matcher = SequenceMatcher(b=template_words, autojunk=False)
    pending = [placed_words(block)]
    for tokens in pending:
        matcher.set_seq1(words := [word for word, _, _ in tokens])
        matches = _best_match_run(matcher.get_matching_blocks()[:-1])
        alignment = {
            match.a + offset: match.b + offset
            for match in matches
            for offset in range(match.size)
        }
        if len(alignment) < max(min_similarity * len(template_words), 1):
            continue
        first, last = min(alignment), max(alignment)
        pending += [tokens[:first], tokens[last + 1 :]]
        missing = [
            template_words[i]
            for i in sorted(set(range(len(template_words))) - set(alignment.values()))
        ]
        added = [words[i] for i in range(first, last) if i not in alignment]
        similarity = len(alignment) / (len(template_words) + len(added) / 3)
        is_other_license = DISTINGUISHING_WORDS.intersection(missing + added) or any(
            word[0].isdigit() for word in missing
        )
        is_negated = _NEGATION_PATTERN.search(
            " ".join(words[max(first - 3, 0) : first + 1])
        )
        if similarity >= min_similarity and not is_other_license and not is_negated:
            span = {"start": tokens[first][1], "end": tokens[last][2]}
            yield {
                **span,
                "similarity": similarity,
                "missing_words": missing,
                "added_words": added,
            }
