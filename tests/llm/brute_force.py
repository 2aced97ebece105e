"""Brute-force reference implementations used to verify the exact operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator
from itertools import combinations, groupby

import xxhash

from tests.llm.corpora import Document


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def id_order(doc_id: int | None) -> tuple:
    return doc_id is not None, doc_id


def compute_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "1" if 2 * column.count("1") > len(bits) else "0" for column in zip(*bits)
        ),
        2,
    )


def simhash_groups(docs: list[Document]) -> Iterator[tuple]:
    fingerprints = [compute_simhash(doc.text) for doc in docs]
    ids = defaultdict(list)
    for doc, simhash in zip(docs, fingerprints):
        ids[simhash].append(doc.doc_id)
    clusters = find_connected_components(
        ids, [(a, b) for a, b in combinations(ids, 2) if (a ^ b).bit_count() <= 2]
    )
    for doc, simhash in zip(docs, fingerprints):
        yield doc.doc_id, f"{simhash:016x}", min(
            (doc_id for member in clusters[simhash] for doc_id in ids[member]),
            key=id_order,
        )


def remove_common_lines(docs: list[Document]) -> Iterator[tuple]:
    def normalize_line(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    docs_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc.text or "").split("\n"):
            docs_by_line[normalize_line(line)].add((id_order(doc.doc_id), doc.text))
    owner_by_line = {
        line: max(keys)
        for line, keys in docs_by_line.items()
        if len(line) >= 40 and len(keys) >= 5
    }
    for doc in docs:
        lines, doc_key = (doc.text or "").split("\n"), (id_order(doc.doc_id), doc.text)
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_key) == doc_key
        ]
        yield doc.doc_id, len(lines), len(lines) - len(kept_lines), sha256(
            "\n".join(kept_lines)
        )


def word_statistics(doc: Document) -> tuple:
    words = split_words(doc.text)
    lines = [line for line in (doc.text or "").split("\n") if split_words(line)]
    ngrams = sliding_windows(words, 3)
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", doc.text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc.doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def remove_duplicate_substrings(
    docs: list[Document], width: int = 200
) -> Iterator[tuple]:
    texts = [(doc.text or "").encode() for doc in docs]
    hashes = [
        [hash(text[start : start + width]) for start in range(len(text) - width + 1)]
        for text in texts
    ]
    counts = Counter(window_hash for doc_hashes in hashes for window_hash in doc_hashes)
    for doc, text, doc_hashes in zip(docs, texts, hashes):
        mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                mask[start : start + width] = b"\1" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield doc.doc_id, len(text), sum(mask), sum(
            is_removed for is_removed, _ in groupby(mask)
        ), sha256(kept_bytes)


def find_benchmark_hits(
    docs: list[Document], benchmark_items: list[tuple]
) -> Iterator[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for ngram in sliding_windows(words, min(10, len(words))) if words else []:
            item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc in docs:
        words = tokenize(doc.text)
        hit_positions = set()
        ids = set()
        for width in widths:
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    ids.update(map(str, item_ids_by_ngram[ngram] - {None}))
        yield doc.doc_id, len(words), len(hit_positions), len(ids), sha256(
            ",".join(sorted(ids))
        ), bool(hit_positions)


def compute_source_targets(docs: list[Document]) -> dict[str | None, tuple[int, float]]:
    """Return the actual and target word counts for each source."""
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while weights:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3.0 * sizes[source]
            for source in weights
            if weights[source] * scale > 3 * sizes[source]
        }
        targets |= capped or {
            source: weight * scale for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return {source: (sizes[source], targets[source]) for source in sizes}
