"""A small export of edge cases: nulls, duplicates, case variants, cycles, dangling foreign keys and hot keys.

All data is synthetic, including the malformed feeds.
"""

import random
from datetime import date, timedelta

from tests.support import parse_utc, feed, item

NAMES = [
    "Москва",
    "москва",
    "Москва ",
    "Масква",
    "Москваа",
    "Россия",
    "РФ",
    "Центр",
    "МЦ",
    "США",
    "Америка",
    "Штаты",
    "Реклама",
    "Фото",
    "Кольцо А",
    "Кольцо Б",
    "Нигде",
    "Новый Город",
    "Новый Город",
    "Café 😀 Bar",
    "Café 😁 Bar",
    "",
    "Я" * 51,
]
SYNONYMS = [
    ("РФ", "Россия"),
    ("рф", "РОССИЯ"),
    ("МЦ", "Москва"),
    ("МЦ", "Центр"),
    ("МЦ", "Пустота"),
    ("Штаты", "США"),
    ("США", "Америка"),
    ("Кольцо А", "Кольцо Б"),
    ("Кольцо Б", "Кольцо А"),
    ("Центр", "центр"),
    ("Нигде", "Пустота"),
    ("Имя 3", "Фото"),
]
TYPES = ["LOC", "LOC", "LOC", "ORG", "ORG", "PER", "MSC", None]
SOURCES = ["AAA", "AAA", "AAA", "BBB", "BBB", "CCC", "ZZZ"]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    names = NAMES + [f"Имя {number}" for number in range(30)]

    def random_timestamp(start, days):
        return parse_utc(start) + timedelta(minutes=20 * rng.randrange(days * 72))

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_text():
        return " ".join(
            rng.choice(names) + rng.choice(["", ",", " и", "-то"])
            for _ in range(rng.randrange(6))
        )

    entities = [
        (
            entity_id,
            maybe_null(rng.choice([name, name.upper(), name.upper()])),
            random_timestamp("2024-01-01", 70),
            rng.choice(TYPES),
        )
        for entity_id, name in zip(
            [-3, 0, *range(2, 150, 2), 2**40], names[:-10] + NAMES + NAMES
        )
    ]
    days = [
        date(2024, 1, 1) + timedelta(days=offset)
        for offset in [*range(-9, 76), *range(60, 72), *range(64, 70)]
    ]
    news = []
    for news_id in [-1, *range(1, 1200, 2), 2**35]:
        day = rng.choice(days)
        loaded_at = random_timestamp(day.isoformat(), rng.choice([1, 1, 1, 9]))
        uid = maybe_null(f"u{rng.randrange(900)}")
        news.append(
            (
                news_id,
                day if rng.random() < 0.98 else date(1970, 1, 1),
                loaded_at,
                rng.choice(SOURCES),
                uid,
            )
        )
    entity_ids = [row[0] for row in entities] + [
        2**40 + offset for offset in range(1, 4)
    ]
    links = []
    for news_id, _, loaded_at, *_ in [
        *news,
        (2**35 + 5, None, parse_utc("2024-02-02")),
    ]:
        linked_ids = set(
            rng.sample(entity_ids, rng.choice([0, 1, 2, 2, 3, 3, 4, 5, 12]))
        ) | set(rng.sample([2, 4, 6, 8], 2))
        delay_hours = [0, 0, 0, 0, 48, 49, -48, -60]
        links += [
            (news_id, entity_id, loaded_at + timedelta(hours=rng.choice(delay_hours)))
            for entity_id in sorted(linked_ids)
        ]
    links = [link for link in links if link[0] % 50 != 1 and link[1] != 20]

    stage_rows = []
    for _ in range(900):
        loaded_at = random_timestamp("2024-03-11", 4)
        published_at = loaded_at - timedelta(
            hours=rng.choice([0, 1, 1, 2, 2, 5, 47, 48, 49, 400, -30])
        )
        uid = rng.choice(
            [
                f"u{rng.randrange(870, 960)}",
                f"u{rng.randrange(870, 960)}",
                "hot",
                " hot",
                "",
                "u" * 256,
            ]
        )
        name = rng.choice([rng.choice(names), rng.choice(names), "Москва"])
        row = (
            published_at if rng.random() < 0.98 else parse_utc("1970-01-01"),
            rng.choice(SOURCES),
            uid,
            name,
            rng.choice(TYPES),
            loaded_at,
        )
        stage_rows += [tuple(map(maybe_null, row))] * rng.choice([1, 1, 3])

    files = {}
    descriptions = [random_text() for _ in range(12)]
    for _ in range(40):
        fetched_at = random_timestamp("2024-03-12", 3)
        items = []
        for number in rng.choices(range(880, 915), k=rng.randrange(8)):
            published_at = parse_utc("2024-03-08") + timedelta(
                hours=(number - 880) * 5 + rng.choice([0, 0, 0, 24])
            )
            guid = rng.choice([f"u{number}"] * 8 + ["", None, "u" * 256])
            pub_date = rng.choice(
                [published_at.strftime("%a, %d %b %Y %H:%M +0000")] * 8
                + [published_at.isoformat(), "soon"]
            )
            items.append(
                item(
                    guid,
                    pub_date,
                    maybe_null(descriptions[(number + rng.choice([0, 0, 0, 1])) % 12]),
                )
            )
        body = feed(*items)
        files[f"{fetched_at.timestamp():.0f}_{rng.choice(SOURCES)}.xml"] = rng.choice(
            [body] * 8 + [body[:-9], ""]
        )

    gazetteer_rows = [(name, name, rng.choice(TYPES)) for name in names * 2]
    gazetteer_rows += [
        ("Имя", "Просто имя", "PER"),
        ("город", "Город", "LOC"),
        ("москва  и", "Москва И", "ORG"),
        ("!", "Знак", "ORG"),
    ]
    texts = [random_text() for _ in range(40)]
    spans = [
        [
            dict(
                start_pos=0,
                end_pos=2,
                entity_type=rng.choice(TYPES),
                entity_nm=maybe_null(body.split(",")[0]),
            )
        ]
        for body in texts
    ]
    return dict(
        feed_files=list(files.items()),
        gazetteer=[tuple(map(maybe_null, entry)) for entry in gazetteer_rows],
        labeled_texts=[
            (text_id, body, text_id % 5 == 0, spans[text_id])
            for text_id, body in enumerate(texts)
        ],
        stg_news=stage_rows,
        news=news,
        entity=entities,
        news_x_entity=links,
        ref_synonyms=[(*rule, random_timestamp("2024-01-01", 70)) for rule in SYNONYMS]
        + [("Имя 1", "Имя 2", parse_utc("2024-03-10 05:00"))],
        ref_exceptions=[
            ("Реклама", parse_utc("2024-01-01"), "ORG"),
            ("РЕКЛАМА", parse_utc("2024-02-05"), "LOC"),
            ("фото", parse_utc("2024-03-10 01:00"), None),
        ],
        ref_news_src=[
            ("AAA", "Alpha"),
            ("BBB", "Beta"),
            ("CCC", "Beta"),
            ("DDD", "Silent"),
        ],
        ref_entity_type=[("LOC", "Place"), ("ORG", "Organisation"), ("PER", "Person")],
    )
