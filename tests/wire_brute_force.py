"""A plain-Python statement of the newswire results, for checking the Spark jobs on small tables."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict

import pyarrow.parquet as pq

M = 2147483647
COEFFS = [(48271, 11), (69621, 97), (16807, 1013), (39373, 7919), (40692, 104729)]


def decode(content):
    """UTF-8 with U+FFFD for each invalid byte, and how many there are."""
    escaped = content.decode("utf-8", errors="surrogateescape")
    text = re.sub("[\udc80-\udcff]", "\ufffd", escaped)
    return text, escaped


def records(base_dir):
    out, truncated = [], []
    for row in pq.read_table(f"{base_dir}/wire_files.parquet").to_pylist():
        text, escaped = decode(row["content"])
        pos, no = 0, 0
        while True:
            start = text.find("<REUTERS", pos)
            if start < 0:
                break
            end = text.find("</REUTERS>", start)
            if end < 0:
                truncated.append(row["path"])
                break
            rec = text[start:end + len("</REUTERS>")]
            m = re.match(r'<REUTERS[^>]*\bNEWID="([0-9]+)"', rec)
            out.append((row["path"], no, int(m.group(1)) if m else None, rec, len(re.findall("[\udc80-\udcff]", escaped[start:end + len("</REUTERS>")]))))
            no += 1
            pos = end + len("</REUTERS>")
    return out, truncated


def body(rec):
    m = re.search(r"<BODY>(.*?)</BODY>", rec, re.S)
    return None if m is None else m.group(1).replace("\r\n", "\n").replace("\r", "\n")


def shingle_sets(base_dir):
    recs, _ = records(base_dir)
    sets = defaultdict(set)
    for _, _, nid, rec, _ in recs:
        b = body(rec)
        if b is not None and nid is not None:
            sets[nid] |= {t for t in re.split(r"[ \t\n\x0b\f\r]+", b) if t}
            sets.setdefault(nid, set())
    return {d: s for d, s in sets.items()}


def x_of(s):
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16) % M


def signatures(sets):
    return {d: [min((a * x_of(s) + b) % M for s in ss) for a, b in COEFFS] for d, ss in sets.items() if ss}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def similar_pairs(sets, t=0.8):
    docs = sorted(d for d, s in sets.items() if s)
    out = {}
    for a, b in itertools.combinations(docs, 2):
        inter = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if inter * 5 >= union * 4:
            out[(a, b)] = (inter / union, inter)
    return out


def clusters(sets, pairs):
    parent = {d: d for d, s in sets.items() if s}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for d in parent:
        groups[find(d)].append(d)
    return {d: (min(g), len(g)) for g in groups.values() for d in g}
