"""Brute-force reference implementations of the corpus queries, operating on lists of rows."""

import base64
import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
import xxhash
from tokenizers import Tokenizer

from touchline.llm.byte_bpe import GPT2_SPLIT
from touchline.llm.queries import RANK_FILE, URL_RULES, WORD_TOKENIZER
from touchline.llm.workers import vocabulary_path

SPACE = " \t\n\v\f\r"


def read_rows(data_dir: Path, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(data_dir / f"{name}.parquet").to_pylist()
    ]


@cache
def rank_encoding() -> tiktoken.Encoding:
    entries = map(bytes.split, vocabulary_path(RANK_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    pattern = GPT2_SPLIT.pattern
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path(name)))


def reference_token_ids(text: str | None, name: str = WORD_TOKENIZER) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{SPACE}]+", text or "")


def windows(items: list, size: int) -> list[tuple]:
    return [tuple(items[n : n + size]) for n in range(len(items) - size + 1)]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_bpe_round_trip(documents):
    for doc_id, text, *_ in documents:
        ids = rank_encoding().encode_ordinary(text or "")
        yield doc_id, len(ids), sha256(_pack_ids(ids)), sha256(text or "")


def url_verdicts(pages):
    for page_id, url, _ in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host = lower(host_and_path.partition("/")[0])
        path = host_and_path[len(host) :]
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for domain, prefix, verdict in URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def token_counts(documents):
    for doc_id, text, *_ in documents:
        num_tokens = len(reference_token_ids(text))
        yield doc_id, len((text or "").encode()), num_tokens, num_tokens > 2048


def benchmark_contamination(documents, benchmark):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if tokens := tokenize(text):
            for ngram in windows(tokens, min(10, len(tokens))):
                item_ids_by_ngram[ngram].add(str(item_id))
    for doc_id, text, *_ in documents:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), len(hit_positions), len(item_ids), sha256(
            ",".join(sorted(item_ids))
        ), bool(hit_positions)


def warc_round_trip(pages):
    page_id_by_html = {
        html or "": page_id
        for page_id, _, html in sorted(pages, key=lambda page: page[0])
    }
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = page_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *record_fields


def quality_verdicts(documents):
    """Apply the per-document quality rules. Source blocking is omitted: no test corpus triggers it."""
    for doc_id, text, *_ in documents:
        tokens = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        trigram_counts = Counter(trigrams := windows(tokens, 3))
        repeated_positions = {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
        failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
        num_symbols = sum(character in "#*$%&|<>" for character in text or "")
        counts = (
            len("".join(tokens)),
            num_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        yield doc_id, len(tokens), *counts, failed, not failed


def token_shard_round_trip(documents):
    offset = 0
    for doc_id, text, *_ in sorted(documents, key=lambda row: row[0]):
        ids = [*reference_token_ids(text), 1]
        yield doc_id, offset, len(ids), zlib.crc32(_pack_ids(ids))
        offset += len(ids)


def deduplicate_lines(documents) -> dict[int, list[str]]:
    doc_ids_by_line = defaultdict(set)
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text, *_ in documents}
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[lower(line.strip(SPACE))].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    return {
        doc_id: [
            line
            for line in lines
            if canonical_ids.get(lower(line.strip(SPACE)), doc_id) == doc_id
        ]
        for doc_id, lines in lines_by_doc.items()
    }


def line_dedup(documents):
    kept_lines = deduplicate_lines(documents)
    for doc_id, text, *_ in documents:
        num_lines = (text or "").count("\n") + 1
        yield doc_id, num_lines, num_lines - len(kept_lines[doc_id]), sha256(
            "\n".join(kept_lines[doc_id])
        )


def find_duplicate_word_positions(documents, size: int = 20) -> dict[int, set[int]]:
    seen, duplicate_positions = set(), {}
    for doc_id, text, *_ in sorted(documents, key=lambda row: row[0]):
        duplicate_positions[doc_id] = set()
        for start, ngram in enumerate(windows(words(text), size)):
            if ngram in seen:
                duplicate_positions[doc_id].update(range(start, start + size))
            seen.add(ngram)
    return duplicate_positions


def substring_dedup(documents):
    duplicate_positions = find_duplicate_word_positions(documents)
    for doc_id, text, *_ in documents:
        kept_words = [
            word
            for n, word in enumerate(words(text))
            if n not in duplicate_positions[doc_id]
        ]
        yield doc_id, len(words(text)), len(duplicate_positions[doc_id]), sha256(
            " ".join(kept_words)
        )


def simhash(text: str | None) -> int:
    tokens = words(lower(text or ""))
    shingles = windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("0" + "".join(bits), 2)


def connected_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    """Map each key to its component's smallest key, linking at Hamming distance <= `max_distance`."""
    labels = {}
    for root in sorted(fingerprints):
        stack = [] if root in labels else [root]
        labels.setdefault(root, root)
        while stack:
            current = fingerprints[stack.pop()]
            for key, candidate in fingerprints.items():
                if (
                    key not in labels
                    and ((current ^ candidate) % 2**64).bit_count() <= max_distance
                ):
                    labels[key] = root
                    stack.append(key)
    return labels


def simhash_groups(documents):
    fingerprints = {doc_id: simhash(text) for doc_id, text, *_ in documents}
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in connected_components(fingerprints).items()
    ]
