"""Plain Python versions of the corpus operators, one document at a time, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACES = re.compile("[\\x20\\x09-\\x0D]+")


def words(text):
    return [w for w in SPACES.split(text or "") if w]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def joined(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def secret_spans(text):
    text, out = text or "", []
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out += [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.ASCII) if len(m[1]) >= 6]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return out


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_spans(text):
    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            out.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, "phone", m.end()))
    return out


def statistics(text):
    text = text or ""
    own = words(text)
    windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
    covered = {i + k for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if words(x)]
    return {
        "n_words": len(own),
        "word_chars": sum(map(len, own)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def contamination(text, benchmark):
    """(words, words hit, ids of items that occur)."""
    own, hit, items = alphanumeric(text), set(), set()
    places = {}
    for n in {min(10, len(alphanumeric(t))) for _, t in benchmark} - {0}:
        for i in range(len(own) - n + 1):
            places.setdefault(tuple(own[i : i + n]), []).append(i)
    for item_id, item in benchmark:
        item = alphanumeric(item)
        n = min(10, len(item))
        for s in range(len(item) - n + 1) if n else []:
            for i in places.get(tuple(item[s : s + n]), []):
                hit |= set(range(i, i + n))
                items.add("" if item_id is None else str(item_id))
    return len(own), len(hit), sorted(items)


def shingles(text):
    own = words((text or "").translate(LOWER))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def components(texts, percent=75):
    """The smallest reachable index of each text, over pairs that share ``percent`` percent of their shingles or more."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(i, j) for h in holders.values() for n, j in enumerate(h) for i in h[:n]}
    for i, j in pairs:
        if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return [find(i) for i in range(len(texts))]


def word_scores(rows):
    """For (doc_id, text) rows: held out, tokens, known tokens, training tokens and the single-word score."""
    held = [zlib.crc32(str("" if i is None else i).encode()) % 7 == 2 for i, _ in rows]
    tokens = [[*words((t or "").translate(LOWER)), None] for _, t in rows]
    counts = Counter(w for h, own in zip(held, tokens, strict=True) if not h for w in own)
    total = sum(counts.values())
    scale = total + len(counts) + 1
    return [
        (h, len(own), sum(counts[w] > 0 for w in own), total, sum(math.log10((counts[w] + 1) / scale) for w in own))
        for h, own in zip(held, tokens, strict=True)
    ]
