"""Brute-force reference implementations of the corpus operators. Documents are ``(doc_id, text)`` pairs."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def runs(positions):
    """Merge consecutive integers into maximal half-open spans."""
    groups = [
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(group[0][1], group[-1][1] + 1) for group in groups]


def line_dedup(docs, min_length, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        max_doc_id = max(doc_ids - {None}, default=None)
        return (
            len(normalize(line)) < min_length
            or len(doc_ids) < min_documents
            or doc_id == max_doc_id
        )

    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def contamination(docs, items, window):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - window, 0) + 1):
                item_ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hits), runs(hits), sorted(
            map(str, matched_ids - {None})
        ), bool(hits)


def deduplicate_word_windows(docs, window):
    seen = set()
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, deduped_text, len(words), len(removed), runs(removed)


def remove_repeated_bytes(docs, width):
    def hash_windows(text):
        data = (text or "").encode()
        return [
            hash(data[start : start + width]) for start in range(len(data) - width + 1)
        ]

    counts = Counter(
        window_hash for _, text in set(docs) for window_hash in hash_windows(text)
    )
    for doc_id, text in docs:
        data = (text or "").encode()
        start_spans = runs(
            start
            for start, window_hash in enumerate(hash_windows(text))
            if counts[window_hash] > 1
        )
        removed = {
            position
            for start, end in start_spans
            for position in range(start, end + width - 1)
        }
        retained_bytes = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        yield doc_id, len(data), len(removed), runs(removed), retained_bytes


def maximal_repeats(docs, min_length):
    """Yield ``(length, occurrences)`` for each repeated substring that is both left- and right-maximal."""
    contexts_by_substring = defaultdict(list)
    for doc_id, text in docs:
        data = [("start", doc_id), *(text or "").encode(), ("end", doc_id)]
        for start, end in combinations(range(1, len(data)), 2):
            contexts_by_substring[bytes(data[start:end])].append(
                ((doc_id, start - 1), data[start - 1], data[end])
            )
    for substring, contexts in contexts_by_substring.items():
        occurrences, before, after = zip(*contexts)
        if (
            len(substring) >= min_length
            and len(set(before)) > 1
            and len(set(after)) > 1
        ):
            yield len(substring), sorted(occurrences)


def simhash(text, shingle_size=3):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    hashes = Counter(
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    )
    votes = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit, count in enumerate(votes) if 2 * count > len(starts))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    """Return the key pairs whose fingerprints have a Hamming distance of at most ``max_distance``."""
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def compute_capped_targets(sizes, weights, budget, max_epochs):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while pending := {
        source: weight for source, weight in weights.items() if source not in targets
    }:
        shares = {
            source: remaining_budget * weight / sum(pending.values())
            for source, weight in pending.items()
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in pending
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets
