"""Plain Python statements of what the corpus queries return, one text at a time, for
comparison on small tables."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from math import log10

import xxhash

WORD = re.compile("[^\x20\x09-\x0d]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def small(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def secrets(text):
    text, found = text or "", []
    names = ["password", "passwd", "secret", "token", "apikey", "api_key"]
    either = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in names)
    for m in re.finditer(rf"""({either})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 12:
            found.append((m.start(), 0, f"assign:{m.start()}:{m.end()}"))
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    n = Counter(x[1] for x in found)
    return n[0], n[1], n[2], sha(",".join(x[2] for x in sorted(found)))


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_data(text):
    found, n = [], []
    for kind, pattern in PATTERNS.items():
        own = []
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and _luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            own.append(f"{kind}:{m.start()}:{m.end()}")
        found += own
        n.append(len(own))
    return *n, sha(",".join(found))


def quality(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed)


def passages(texts, items):
    """For each text: words, words hit, items hit and their digest, contaminated."""
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", small(text))

    windows = defaultdict(set)
    for item_id, text in items:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[i : i + size])].add(str(item_id))
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if own := windows.get(tuple(w[i : i + size])):
                    found |= own
                    hit |= set(range(i, i + size))
        out.append((len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return out


def token_pieces(tokenizer, text, capacity=2048):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    parts = [ids[i : i + capacity] for i in range(0, len(ids), capacity)]
    return [(i, i * capacity, len(p), zlib.crc32(struct.pack(f"<{len(p)}I", *p))) for i, p in enumerate(parts)]


def base_scores(texts, training):
    counts = Counter()
    for text in training:
        counts.update([*WORD.findall(small(text)), None])
    total, different = sum(counts.values()), len(counts)
    out = []
    for text in texts:
        words = [*WORD.findall(small(text)), None]
        score = sum(log10((counts[w] + 1) / (total + different + 1)) for w in words)
        out.append((len(words), sum(w in counts for w in words), total, round(score, 4)))
    return out


def near_duplicates(rows, most=3):
    """(doc_id, fingerprint, component_id) of (doc_id, text) rows, comparing all pairs."""
    prints = []
    for _, text in rows:
        words = WORD.findall(small(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = [r[0] for r in rows]
    changed = True
    near = [[j for j, b in enumerate(prints) if (a ^ b).bit_count() <= most] for a in prints]
    while changed:
        changed = False
        for i, js in enumerate(near):
            least = min(root[j] for j in js)
            if least < root[i]:
                root[i], changed = least, True
    return [(r[0], f"{p:016x}", c) for r, p, c in zip(rows, prints, root, strict=True)]
