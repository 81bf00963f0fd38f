"""Articles of one product against a plain search, over labels made up for the test."""

from __future__ import annotations

import random
from decimal import Decimal

from tillbook.plans.articles import same_products


def test_products_equal_a_plain_search(spark):
    draw = random.Random(4)
    spellings = [["Café  crème", " café crème ", "CAFÉ\u00a0CRÈME", "cafe\u0301 crème"], ["cafe creme"], ["ﬁlet", "Filet\n"], ["", "  ", None], *([f"item {i}"] for i in range(40))]
    names = [(article, kind, draw.choice(spellings[kind])) for article in range(60) for kind in draw.choices(range(len(spellings)), k=draw.randint(1, 2))]
    price = {article: draw.choice([Decimal("1.00"), Decimal("2.50"), None]) for article in range(60)}
    group = {article: article for article in price}
    for _ in price:
        for a, kind, _label in names:
            for b, other, _label in names:
                if kind == other != 3 and price[a] == price[b] is not None:
                    group[a] = group[b] = min(group[a], group[b])
    members = [*group.values()]
    wanted = {(group[a], a, members.count(group[a]), price[a]) for a in price if members.count(group[a]) > 1}
    labels = spark.createDataFrame([(a, label) for a, _, label in names * 2], "article_id long, libelle string")
    prices = spark.createDataFrame([*price.items()], "article_id long, unit_price decimal(20,2)")
    rows = [tuple(r) for r in same_products(labels, prices).collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted
    assert same_products(labels.limit(0), prices).count() == 0
