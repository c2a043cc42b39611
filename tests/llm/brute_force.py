"""Plain single-process versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digest(spans: list[tuple[str, int, int]], kinds: list[str]) -> str:
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))
    return sha256(",".join(f"{k}:{a}:{b}" for k, a, b in ordered))


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    return [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m)]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m)]


def benchmark_hits(texts: list[str | None], items: list[tuple[object, str | None]], window: int = 10) -> list[tuple]:
    """n_words, n_hit, n_items and items_sha256 of every text."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    windows: dict[tuple, set[str]] = {}
    for item_id, text in items:
        words = split(text)
        for i in range(max(1, len(words) - window + 1)) if words else []:
            windows.setdefault(tuple(words[i : i + window]), set()).add(str(item_id))
    out = []
    for text in texts:
        words = split(text)
        hit, found = set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                owners = windows.get(tuple(words[i : i + n]))
                if owners:
                    hit.update(range(i, i + n))
                    found |= owners
        out.append((len(words), len(hit), len(found), sha256(",".join(sorted(found)))))
    return out


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash_components(ids: list[int], values: list[int], max_bits: int = 4) -> list[int]:
    """Smallest id that links lead to, for every id."""
    bits = np.array(values, dtype=np.uint64)
    label = list(range(len(ids)))

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= max_bits):
            a, b = root(i), root(int(j))
            label[max(a, b)] = min(a, b)
    least: dict[int, int] = {}
    for i, name in enumerate(ids):
        least[root(i)] = min(name, least.get(root(i), name))
    return [least[root(i)] for i in range(len(ids))]


def best_products(ids: list[int], vectors: list, k: int, every: int) -> list[tuple[int, int, int, int]]:
    """query_id, rank, vec_id and score by sorting all products."""
    usable = [(i, np.floor(256 * np.array(v, dtype=float))) for i, v in zip(ids, vectors) if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, a in usable:
        if q % every == 0:
            scored = sorted((-int(a @ b), i) for i, b in usable if i != q and len(a) == len(b))
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)
