"""License notices in documents: exact phrases and approximate short notices.

A notice of m characters with at most e edits holds at least one of its e + 1 pieces
unchanged. All pieces are searched at once; only around their hits does the regex
library look for the notice with bounded edits, and it reports where the match lies.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases whose label needs the exact words.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Short notices and their labels; a tenth of a notice's characters may differ.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this work is licensed under the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "all rights reserved": "reserved",
}
# Bytes that don't belong to words (lower case) become spaces.
SEPARATORS = bytes(32 if b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F else b for b in range(256))
FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double, spans array<struct<label:string,start:long,end:long,edits:int>>"


class LicenseScanner:
    def __init__(self, phrases: dict[str, str], notices: dict[str, str], edit_share: float = 0.1):
        self.phrases = [(f" {p} ".encode(), label) for p, label in phrases.items()]
        self.notices = []
        seeds = defaultdict(list)
        for n, (notice, label) in enumerate(notices.items()):
            edits = int(len(notice) * edit_share)
            self.notices.append((label, len(notice), edits, regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={edits}}}")))
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                seeds[notice[start:end]].append((n, start))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def windows(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Stretches of ``text`` in which a notice can lie: joined, so each is searched once."""
        stretches = defaultdict(list)
        for last, (length, places) in self.seeds.iter(text):
            for n, offset in places:
                size, edits = self.notices[n][1:3]
                start = last + 1 - length - offset - edits
                if stretches[n] and start <= stretches[n][-1][1]:
                    stretches[n][-1][1] = max(stretches[n][-1][1], start + size + 2 * edits)
                else:
                    stretches[n].append([start, start + size + 2 * edits])
        for n, found in stretches.items():
            for start, end in found:
                yield n, max(0, start), end

    def scan(self, text: str | None) -> tuple:
        words = (text or "").encode().lower().translate(SEPARATORS).split()
        joined = b" " + b" ".join(words) + b" "
        starts, base = [], set()
        for phrase, label in self.phrases:
            at = joined.find(phrase)
            while at >= 0:
                starts.append(at)
                base.add(label)
                at = joined.find(phrase, at + 1)
        spans, score = [], 1.0 if base else 0.0
        plain = joined.decode()
        for n, start, end in self.windows(plain):
            label, size, _, pattern = self.notices[n]
            for match in pattern.finditer(plain, start, min(end, len(plain))):
                edits = sum(match.fuzzy_counts)
                score = max(score, 1 - edits / size)
                spans.append({"label": label, "start": plain.count(" ", 0, match.start() + 1) - 1, "end": plain.count(" ", 0, match.end()), "edits": edits})
        first, last = [joined.count(b" ", 0, at) for at in (min(starts), max(starts))] if starts else (None, None)
        return len(words), len(starts), first, last, sorted(base), sorted(base | {s["label"] for s in spans}), score, spans


def scan_licenses(text: Column, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> Column:
    """What the license search finds in whole texts, as one struct.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared in ASCII
    lower case. ``n_base`` counts all places of the exact ``phrases``, ``first_word`` and
    ``last_word`` are the smallest and largest word where one starts, ``labels`` adds those
    of approximate ``notices``, ``spans`` says where these lie (words, end excluded) with
    their edits, and ``score`` is the share of the best match that is unchanged. Null and
    empty texts have no words and no finds.
    """
    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(phrases, notices)
        names = [part.split()[0] for part in FOUND.split(", ")]
        for texts in batches:
            found = pd.DataFrame([scanner.scan(t) for t in texts], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)
