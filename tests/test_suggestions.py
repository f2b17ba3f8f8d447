"""Alias suggestions against a comparison of every spelling with every listed name."""

from __future__ import annotations

import random

from procura.operators.suggestions import alias_suggestions
from tests.rows import DEFAULT_ALIASES, aliases, raw_orders


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_close_name_is_suggested(spark):
    """Made-up misspellings of listed names, at every distance up to three."""
    random_ = random.Random(4)
    listed = [*DEFAULT_ALIASES, ("supplier", "Ünlü Süd", "Ünlü Süd"), ("supplier", "ABC Pvt Lt", "Other Ltd"), ("transport", "Ai", "Air")]
    typed = ["Acme", "", "  ", None, "x" * 3000, "road ", "ROAD"]
    for _, alias, _ in listed * 6:
        letters = list(alias)
        for _ in range(random_.randrange(4)):
            at = random_.randrange(len(letters))
            letters[at : at + random_.randrange(2)] = random_.choice(["", "q", "é"])
            letters = letters or ["z"]
        typed.append("".join(letters))
    rows = [{"supplier_name": x, "warehouse_city": x, "transport_mode": x} for x in typed for _ in range(2)]
    found = [tuple(r) for r in alias_suggestions(raw_orders(spark, *rows), aliases(spark, *listed)).collect()]

    title = lambda x: "".join(c.upper() if i == 0 or not x[i - 1].isalpha() else c.lower() for i, c in enumerate(x))
    expected = set()
    for kind in ("supplier", "warehouse", "transport"):
        names = {(title(x.strip()), canonical) for k, alias, canonical in listed if k == kind for x in (alias, canonical)}
        spellings = [title(x.strip()) for x in typed if x and x.strip()]
        for spelling in set(spellings) - {name for name, _ in names}:
            for canonical in {c for _, c in names}:
                distance = min(_distance(spelling, name) if len(spelling) < 99 else 99 for name, c in names if c == canonical)
                if distance <= 2:
                    expected.add((kind, spelling, canonical, distance, 2 * spellings.count(spelling)))
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20
