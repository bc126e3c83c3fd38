"""Brute-force reference implementations of the operators, for small inputs."""

import re
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, width: int) -> set[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {" ".join(words[start : start + width]) for start in starts}


def near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    shingles = {
        doc_id: shingle_set(text, width) for doc_id, text in rows if doc_id is not None
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n]))
        for n, _ in rows
        if n is not None
    ]


def mix_targets(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped := sizes.keys() - targets.keys():
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        limits = {name: max_epochs * sizes[name] for name in uncapped}
        capped = {name: limit for name, limit in limits.items() if shares[name] > limit}
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets
