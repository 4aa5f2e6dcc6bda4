"""Brute-force reference implementations of the corpus operators, on lists of (doc_id, text)."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Secret kind -> (regex, capture group to check, minimum length of that group).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWERCASE_TABLE))


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def smallest_reachable(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def near_components(docs: list[tuple], width: int) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}

    def is_near_duplicate(pair: tuple[int, int]) -> bool:
        small, large = sorted((shingle_sets[doc_id] for doc_id in pair), key=len)
        overlap = len(small & large) if 5 * len(small) >= 4 * len(large) else 0
        return overlap > 0 and 100 * overlap >= 80 * (len(small) + len(large) - overlap)

    return smallest_reachable(
        shingle_sets, filter(is_near_duplicate, combinations(shingle_sets, 2))
    )


def find_strong_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_starts = defaultdict(list)
    for start in range(len(words) - 4):
        ngram_starts[tuple(words[start : start + 5])].append(start)
    repeated = {
        start + step
        for starts in ngram_starts.values()
        if starts[1:]
        for start in starts
        for step in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(count - 1 for count in Counter(lines).values()),
        "n_repeat_words": len(repeated),
    }


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, int, float]]:
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    total = counts.total()
    freqs_per_text = [
        [counts[token] for token in [*split_lowercase_words(text), None]]
        for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in freqs),
        )
        for freqs in freqs_per_text
    ]


def context_tree_bits(
    train_texts: list[str | None], texts: list[str | None], depth: int
) -> list[float]:
    """Compute CTW code lengths by comparing the training data's weighted probability with and without each new bit."""

    def iter_bits(text: str | None):
        data = b"\xff" * depth + (text or "").encode() + b"\xfe"
        for pos in range(depth, len(data)):
            bits = f"{data[pos]:08b}"
            yield from (
                (bits[:n], data[pos - depth : pos], int(bits[n])) for n in range(8)
            )

    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit in (
        observation for text in train_texts for observation in iter_bits(text)
    ):
        for start in range(depth + 1):
            counts[prefix, context[start:]][bit] += 1
            if start:
                children[prefix, context[start:]].add(context[start - 1 :])

    @cache
    def log_weighted(
        prefix: str, node: bytes, context: bytes | None = None, bit: int | None = None
    ) -> float:
        zeros, ones = (
            n + (symbol == bit) for symbol, n in enumerate(counts[prefix, node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == depth:
            return log_kt
        on_path = {context[-len(node) - 1 :]} if context else set()
        log_split = sum(
            log_weighted(prefix, child) for child in children[prefix, node] - on_path
        )
        log_split += sum(log_weighted(prefix, child, context, bit) for child in on_path)
        return max(log_kt, log_split) + math.log(
            (1 + math.exp(-abs(log_kt - log_split))) / 2
        )

    def code_length(text: str | None) -> float:
        nats = sum(
            log_weighted(prefix, b"") - log_weighted(prefix, b"", *rest)
            for prefix, *rest in iter_bits(text)
        )
        return nats / math.log(2)

    return list(map(code_length, texts))


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def search(items: tuple[int, ...], free_space: tuple[int, ...]) -> int:
        if not items:
            return len(free_space)
        choices = [
            (*free_space[:n], free - items[0], *free_space[n + 1 :])
            for n, free in enumerate((*free_space, capacity))
        ]
        return min(
            search(items[1:], tuple(sorted(choice)))
            for choice in choices
            if min(choice) >= 0
        )

    return search(tuple(sorted(lengths, reverse=True)), ())


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)
