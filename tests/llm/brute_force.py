"""Brute-force reference implementations of the corpus operators, for small inputs."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby

Documents = Sequence[tuple[int, str | None]]

PII_SEED_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    grouped = groupby(enumerate(sorted(positions)), key=lambda pair: pair[1] - pair[0])
    return [
        {"start": run[0][1], "end": run[-1][1] + 1}
        for run in (list(run) for _, run in grouped)
    ]


def find_repeated_word_positions(docs: Documents, width: int) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id, text in sorted(docs):
        removed[doc_id] = set()
        for start, window in enumerate(windows(words(text), width)):
            if window in seen:
                removed[doc_id].update(range(start, start + width))
            seen.add(window)
    return removed


def find_repeated_byte_positions(docs: Documents, length: int) -> dict[int, set[int]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in docs}
    window_hashes = {
        doc_id: [
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        ]
        for doc_id, data in encoded.items()
    }
    counts = Counter(h for hashes in window_hashes.values() for h in hashes)
    start_spans = {
        doc_id: positions_to_spans(pos for pos, h in enumerate(hashes) if counts[h] > 1)
        for doc_id, hashes in window_hashes.items()
    }
    return {
        doc_id: {
            pos
            for span in spans
            for pos in range(span["start"], span["end"] + length - 1)
        }
        for doc_id, spans in start_spans.items()
    }


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def find_jaccard_pairs(
    docs: Documents, width: int, threshold: float
) -> list[tuple[int, int]]:
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    ratio = Fraction(str(threshold))
    return [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= ratio * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    starts = [
        start
        for start, ngram in enumerate(windows(tokens, 8))
        if ngram_counts[ngram] > 1
    ]
    repeated_positions = {pos for start in starts for pos in range(start, start + 8)}
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _is_valid_pii_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match.split(".")
        )
    if kind == "card":
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_pii_seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_SEED_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_pii_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_source_targets(
    sizes: dict, weights: dict, volume: float, max_copies: int
) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (volume * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_copies * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: float(max_copies * sizes[source]) for source in over_cap}
    return capped


def token_rules(
    examples: Sequence[tuple[set[str], bool]], min_confidence: float, min_count: int
) -> list[tuple]:
    url_counts, unwanted_counts = Counter(), Counter()
    for tokens, unwanted in examples:
        itemsets = [
            frozenset(subset)
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ]
        url_counts.update(itemsets)
        unwanted_counts.update(itemsets if unwanted else ())
    confidences = {
        rule: count / url_counts[rule]
        for rule, count in unwanted_counts.items()
        if count >= min_count
    }
    return sorted(
        (
            sorted(rule, key=lambda token: (url_counts[frozenset([token])], token)),
            confidence,
            unwanted_counts[rule] / len(examples),
        )
        for rule, confidence in confidences.items()
        if confidence >= min_confidence
        and all(confidences.get(rule - {token}, -1) < confidence for token in rule)
    )
