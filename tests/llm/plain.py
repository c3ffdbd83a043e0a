"""The operators' results worked out in plain Python, one document at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    """A-Z as a-z, all else as it is."""
    return text.translate({c: c + 32 for c in range(65, 91)})


def digest(spans: list[tuple[int, int, int]], kinds: tuple[str, ...]) -> str:
    """SHA-256 of kind:start:end by start, then kind."""
    listed = sorted(spans, key=lambda s: (s[0], s[2]))
    return hashlib.sha256(",".join(f"{kinds[k]}:{a}:{b}" for a, b, k in listed).encode()).hexdigest()


def kept_lines(docs: list[tuple[int, str | None]], least: int = 40, many: int = 5) -> dict[int, tuple]:
    """Per document: lines, dropped lines and the digest of the rest."""
    split = {i: (t or "").split("\n") for i, t in docs}
    holders: dict[str, set[int]] = {}
    for i, lines in split.items():
        for line in lines:
            holders.setdefault(lower(line.strip(SPACE)), set()).add(i)
    gone = {k: max(h) for k, h in holders.items() if len(k) >= least and len(h) >= many}
    out = {}
    for i, lines in split.items():
        stay = [x for x in lines if gone.get(lower(x.strip(SPACE)), i) == i]
        out[i] = (len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest())
    return out


def secrets(text: str | None) -> tuple:
    """Counts and digest of the known forms of credentials."""
    text = text or ""
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [[(*m.span(), 0) for m in assign.finditer(text) if len(m[2]) >= 6],
             [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
             [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
    return (*map(len, found), digest(sum(found, []), ("assign", "access", "hex")))


def luhn(value: str) -> bool:
    total = 0
    for k, d in enumerate(int(c) for c in reversed(value) if c.isdigit()):
        total += d if k % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def personal(text: str | None) -> tuple:
    """Counts and digest of the known forms of personal data."""
    text = text or ""
    digits = lambda v: len(re.sub("[^0-9]", "", v))
    forms = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= digits(v) <= 19 and luhn(v)),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= digits(v) <= 15)]
    found = [[(*m.span(), k) for m in re.finditer(p, text) if valid(m[0])] for k, (p, valid) in enumerate(forms)]
    return (*map(len, found), digest(sum(found, []), ("email", "ip", "card", "phone")))


def measures(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def shingles(text: str | None, n: int) -> frozenset:
    words = WORD.findall(lower(text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)))


def linked(docs: list[tuple[int, str | None]], n: int, percent: int) -> dict[int, tuple]:
    """Per document: size of its set, and the smallest id that links reach; compares all pairs."""
    sets = {i: shingles(t, n) for i, t in docs}
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    order = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for k, i in enumerate(order):
        for j in order[k + 1 :]:
            if 100 * len(sets[i]) < percent * len(sets[j]):
                break
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}
