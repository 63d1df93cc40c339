"""Run the pre-tokenization and model stages of a Hugging Face tokenizer separately.

The `tokenizers` library normalises text, splits it into pre-tokens and runs the model on each one
independently. Pre-tokens repeat heavily in a corpus, so separating the stages lets the model run
only once per distinct pre-token.
"""

import codecs
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from touchline.llm.ragged import Ragged, dictionary_encode_words

# Per-worker pre-token cache limit. Above this size, entries not in the current batch are evicted.
CACHE_BYTES = 40 << 20

# Config of lowercasing word BPE tokenizers, which discard whitespace and never match across it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin and Cyrillic letters and common punctuation that are unchanged by NFC and lowercase to a
# single character. For these, Arrow kernels and `tokenizers` agree in every Unicode version.
_SIMPLE_CHAR_RANGES = (
    r"!-~\x{A1}-\x{12F}\x{131}-\x{17F}\x{400}-\x{45F}\x{2010}-\x{2027}"
)

# Byte-level models map non-printable bytes to code points from U+0100 up, and the rest to Latin-1.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

_ADDED_TOKEN_PREFIX = "\0added:"


class PretokenCodec:
    """Splits text into pre-tokens and encodes them, given the contents of a tokenizer file.

    The token ids match `Tokenizer.encode` without added special tokens, truncation or padding.
    An added token's string in the input is encoded as that token, matching the library's default.
    """

    def __init__(self, tokenizer_file: bytes):
        config = json.loads(tokenizer_file)
        added_tokens = config["added_tokens"]
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in added_tokens for flag in unsupported_flags):
            raise ValueError(
                "Only added tokens that are matched literally are supported"
            )
        if config["pre_tokenizer"] is None:
            raise ValueError("The tokenizer has no pre-tokenizer")

        tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        self._added_ids = {
            _ADDED_TOKEN_PREFIX + token["content"]: token["id"]
            for token in added_tokens
        }
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added_strings = longest_first
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._works_by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRETOKENIZERS
            and not re.search(r"\s", "".join(longest_first))
        )
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def ids(self, pretoken: str) -> list[int]:
        """Return the token ids for a single pre-token."""
        if pretoken in self._added_ids:
            return [self._added_ids[pretoken]]
        return [token.id for token in self._model.tokenize(pretoken)]

    def split(self, texts: pa.Array) -> tuple[Ragged, pa.StringArray]:
        """Pre-tokenize texts, returning per-text indices and a dictionary of distinct pre-tokens."""
        if self._works_by_word:
            segment_indices, distinct_words = dictionary_encode_words(texts)
            pretoken_lists = self._split_words(distinct_words)
        else:
            segment_indices = Ragged(np.arange(len(texts)), np.arange(len(texts) + 1))
            pretoken_lists = self._split_by_library(texts.fill_null(""))
        dict_encoded = pretoken_lists.flatten().dictionary_encode()
        pretoken_indices = pa.ListArray.from_arrays(
            pretoken_lists.offsets, dict_encoded.indices
        )
        return segment_indices.expand(pretoken_indices), dict_encoded.dictionary

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        indices, pretokens = self.split(texts)
        return indices.expand(self._ids_of_all(pretokens))

    def _ids_of_all(self, pretokens: pa.StringArray) -> pa.ListArray:
        """Return the token ids for distinct pre-tokens, running the model only on cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            in_use = pc.is_in(self._known, pretokens)
            self._known = self._known.filter(in_use)
            self._known_ids = self._known_ids.filter(in_use)
        batch_indices = pc.index_in(self._known, pretokens)
        cache_indices = np.full(len(pretokens), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()

        misses = pretokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        new_ids = pa.array(
            map(self.ids, misses.to_numpy(zero_copy_only=False)), self._known_ids.type
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _pretokens(self, text: str) -> Iterator[str]:
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                yield _ADDED_TOKEN_PREFIX + part
            elif part:
                splits = self._pre_tokenizer.pre_tokenize_str(self._normalize(part))
                yield from (pretoken for pretoken, _ in splits)

    def _split_by_library(self, texts: pa.Array) -> pa.ListArray:
        pretoken_lists = [list(self._pretokens(text.as_py())) for text in texts]
        return pa.array(pretoken_lists, pa.list_(pa.string()))

    def _split_words(self, words: pa.StringArray) -> pa.ListArray:
        """Pre-tokenize simple words with Arrow kernels, falling back to `tokenizers` for the rest."""
        needs_fallback = pc.match_substring_regex(words, f"^$|[^{_SIMPLE_CHAR_RANGES}]")
        for added_token in self._added_strings:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(words, added_token)
            )
        lowercased = pc.utf8_lower(words.filter(pc.invert(needs_fallback)))
        # A purely alphabetic word is a single pre-token, so most words can skip the regex.
        needs_regex = pc.invert(pc.utf8_is_alpha(lowercased))
        spaced = pc.replace_substring_regex(
            lowercased.filter(needs_regex), _WORD_PATTERN, r"\0 "
        )
        delimited = pc.replace_with_mask(
            lowercased, needs_regex, pc.ascii_rtrim_whitespace(spaced)
        )
        matches = pc.ascii_split_whitespace(delimited)
        arrow_splits = pa.ListArray.from_arrays(
            matches.offsets, _to_byte_level(matches.flatten())
        )

        all_splits = pa.concat_arrays(
            [arrow_splits, self._split_by_library(words.filter(needs_fallback))]
        )
        mask = needs_fallback.to_numpy(zero_copy_only=False)
        return all_splits.take(
            np.where(mask, len(arrow_splits) + np.cumsum(mask), np.cumsum(~mask)) - 1
        )


def _to_byte_level(strings: pa.StringArray) -> pa.StringArray:
    """Map each UTF-8 byte to its byte-level character. The strings must not contain spaces."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), " ")[
        0
    ]
    mapped, _ = codecs.charmap_decode(joined.as_buffer(), "strict", _BYTE_TO_UNICODE)
    return pc.split_pattern(pa.array([mapped]), _BYTE_TO_UNICODE[ord(" ")]).flatten()


@lru_cache(maxsize=1)
def load_codec(tokenizer_file: bytes) -> PretokenCodec:
    """Load a codec from tokenizer file contents. Workers reuse it and its cache across tasks."""
    return PretokenCodec(tokenizer_file)
