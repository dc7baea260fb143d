"""Brute-force reference implementations used to verify the corpus operators."""

import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from hashlib import sha256
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from holdfast.llm.tokens import resolve_tokenizer_path


def compute_word_statistics(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def detect_contamination(
    text: str | None, items: list[tuple], window_words: int = 10
) -> dict:
    def tokenize(raw_text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
            )
        )

    @cache
    def starts_by_window(size: int) -> dict[tuple, list[int]]:
        starts = defaultdict(list)
        for start in range(len(words)):
            starts[words[start : start + size]].append(start)
        return starts

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), window_words)
        windows = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for window in windows
            for start in starts_by_window(size).get(window, ())
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": item_ids,
        "contaminated": bool(hit_positions),
    }


def label_connected_components(nodes: set, edges: list[tuple]) -> dict:
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + size] for start in range(max(1, len(words) - size + 1))
    ) - {()}


def jaccard_join(rows: list[tuple]) -> tuple[Counter, Counter]:
    """Return the similar pairs of representative documents and a membership record for each row."""

    def is_similar(a: frozenset, b: frozenset) -> bool:
        return 100 * len(a & b) >= 80 * len(a | b)

    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    eligible = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None and shingle_set
    ]
    min_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(eligible, key=lambda row: -row[0])
    }
    edges = Counter(
        (
            *sorted((min_ids[a], min_ids[b])),
            len(a & b),
            len(a | b),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(min_ids, 2)
        if is_similar(a, b)
    )
    members = [
        (doc_id, len(a), min_ids[a], sum(is_similar(a, b) for _, b in eligible) - 1)
        for doc_id, a in eligible
    ]
    members += [
        (doc_id, len(shingle_set), None, 0)
        for doc_id, shingle_set in doc_shingles
        if doc_id is None or not shingle_set
    ]
    return edges, Counter(members)


def near_duplicate_components(
    rows: list[tuple], shingle_words: int = 5, percent: int = 80
) -> Counter:
    doc_shingles = [(doc_id, shingles(text, shingle_words)) for doc_id, text in rows]
    eligible = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None and shingle_set
    ]
    pairs = (
        pair
        for pair in combinations(eligible, 2)
        if not pair[0][1].isdisjoint(pair[1][1])
    )
    edges = [
        (left, right)
        for (left, a), (right, b) in pairs
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    labels = label_connected_components({doc_id for doc_id, _ in rows}, edges)
    return Counter(
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in doc_shingles
    )


def remove_repeated_spans(rows: list[tuple], width: int = 100) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        results[doc_id] = {
            "n_bytes": len(data),
            "n_removed": sum(removed),
            "removed_spans": [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\1+", removed)
            ],
            "remainder": bytes(
                value for value, is_removed in zip(data, removed) if not is_removed
            ),
        }
    return results


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def periodic_runs(words: list, min_words: int = 6, min_periods: int = 4) -> list[tuple]:
    """Return (start, length, period) for each periodic run by comparing words at every candidate period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_periods + 1):
        min_matches = max(min_words, min_periods * period) - period
        for match in re.finditer(
            b"\1+", (word_ids[period:] == word_ids[:-period]).tobytes()
        ):
            if len(match[0]) >= min_matches:
                period_by_span.setdefault(
                    (match.start(), len(match[0]) + period), period
                )
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs_reference(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [
        dict(zip(("start", "length", "period"), run)) for run in periodic_runs(words)
    ]
    dropped = {
        i
        for run in runs
        for i in range(run["start"] + run["period"], run["start"] + run["length"])
    }
    return {
        "n_words": len(words),
        "n_dropped_words": len(dropped),
        "runs": runs,
        "strongest_run": max(
            runs, key=lambda run: Fraction(run["length"], run["period"]), default=None
        ),
        "collapsed": " ".join(word for i, word in enumerate(words) if i not in dropped),
    }


def fill_in_middle_reference(
    doc_id: int | None, text: str | None, seed: int = 1, percent: int = 90
) -> dict:
    text, hashes = text or "", struct.unpack(
        ">4I", sha256(f"{seed}:{doc_id}".encode()).digest()[:16]
    )
    start, end = sorted(value % (len(text) + 1) for value in hashes[:2])
    prefix = f"<P>{text[:start]}"
    suffix = f"<S>{text[end:]}"
    middle = f"<M>{text[start:end]}"
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or hashes[2] % 100 >= percent
    ):
        result = ("plain", None, None, text)
    elif hashes[3] % 100 < 20:
        result = ("spm", start, end - start, suffix + prefix + middle)
    else:
        result = ("psm", start, end - start, prefix + suffix + middle)
    return dict(
        zip(
            ("n_code_points", "form", "prefix_chars", "middle_chars", "transformed"),
            (len(text), *result),
        )
    )
