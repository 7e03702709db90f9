"""Brute-force versions of the corpus operators: plain Python over a few rows, nothing clever."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    """Only A-Z change."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles(text: str | None, words: int) -> frozenset:
    found = WORD.findall(lower(text))
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def groups(rows: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, tuple[int, int]]:
    """doc_id -> (size of its set, smallest doc_id that links lead to)."""
    sets = {i: shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            holders[x].add(i)
    shared = Counter(pair for ids in holders.values() for pair in combinations(sorted(ids), 2))
    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def without_repeats(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    """(bytes, removed, runs, what is left) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        runs = len(re.findall(b"\x01+", bytes(gone)))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def leaks(text: str | None, items: list[tuple[str, str | None]], window: int) -> tuple[int, int, list[str]]:
    """(words, words inside windows of items, items with such windows)."""
    words = TERM.findall(lower(text))
    hit, found = set(), set()
    for name, item in items:
        terms = TERM.findall(lower(item))
        size = min(window, len(terms))
        windows = {tuple(terms[i : i + size]) for i in range(len(terms) - size + 1)} if terms else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(name)
    return len(words), len(hit), sorted(found)


def repetition(text: str | None, window: int = 8) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated windows)."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    seen = Counter(tuple(words[i : i + window]) for i in range(len(words) - window + 1))
    hit = {j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for j in range(i, i + window)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def first_lines(rows: list[tuple[int | None, str | None]], least: int = 10) -> list[tuple[int, int, str]]:
    """(lines, dropped lines, text left) of each row: a line stays with the smallest id that has it, null ids last."""
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    order = lambda i: (i is None, i or 0)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or min(holders[key(x)]) == order(i)]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def spellings(texts: list[str | None], characters: int = 5, count: int = 3) -> dict[str, tuple]:
    """word -> (form, root, n, number of near words, n of the form)."""
    seen = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    words = {w: n for w, n in seen.items() if len(w) >= characters and n >= count}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    forms, partners = {}, {w: [v for v in words if near(w, v)] for w in words}
    for word, others in partners.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[word]:
            forms[word] = best
    out = {}
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        out[word] = (forms.get(word), root, n, len(partners[word]), words.get(forms.get(word)))
    return out


def aligned(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> list[tuple[list[int], list[int]]]:
    """Groups of ids that stand for the same bytes, from two lists of (id, bytes) with the same bytes in all."""
    out, a, b = [], list(a), list(b)
    while a:
        group, ends = ([], []), [0, 0]
        while not group[0] or ends[0] != ends[1]:
            side = 0 if ends[0] <= ends[1] else 1
            number, data = (a, b)[side].pop(0)
            group[side].append(number)
            ends[side] += len(data)
        out.append(group)
    return out
