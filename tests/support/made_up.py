"""Small synthetic tables for tests, including deliberately malformed text.

Most rows cover an edge case, and the data is skewed: about a third of each table shares one key.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from rolemart.sources import tables
from tests.support.one_by_one import digest
from tests.support.stored import Rows

SOURCES = [
    "orla_jobs",
    "orla_jobs",
    "venko_board",
    "tamsi_remote",
    "kuzo_careers",
    "pelo_gigs",
]
NAMES = ["Vexo", "Zyl++", "Kelvo\\Dock", "Tarn_DB", "TarnXDB", "Учёт", 'Élva, "100%"']
NAMES += [f"Tool {n}" for n in range(17)]
BASE_TIME = datetime(2026, 2, 22, tzinfo=UTC)
STORED_AT = datetime(2026, 3, 1, 3, tzinfo=UTC)
ABSENT = object()

DESCRIPTIONS = [
    "<p>Build <b>things</b>&nbsp;</p><!-- <i>draft</i> --><ul><li> R&amp;D &lt;b&gt;<li>&#1059;&#x447;ёт</ul>",
    "<img alt='a > b'>left<script>if (a < b) { x('</p>') }</script>right<STYLE>p {}</STYLE> 1 < 2 &amp;amp; on",
    "<p> \N{NO-BREAK SPACE}\N{EM SPACE}</p>",
    "plain  text\nin two lines &unknown; &mdash; 🙂",
]
MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " \n",
        "null",
        "[]",
        '"ping"',
        "7",
        "{}",
        "<html>502</html>",
        '{"source": "a", "id": "1"',
    ),
    *(
        '[{"source": "a", "id": "1"}]',
        '{"source": " ", "id": "1"}',
        '{"source": "a", "id": null}',
        '{"Source": "a"}',
    ),
    *(
        f'{{"source": "a", "id": "1", {field}}}'
        for field in ('"remote": "yes"', '"skills": "one"', '"company": "x"')
    ),
    '{"source": "a", "id": "1", "salary": {"salary_from": "abc"}}',
    '{"source": "a", "id": "1", "company": {"id": 1.5}}',
    '{"id": "1", "company": {"name": "No Source"}}',
    "{'source': 'orla_jobs', 'id': '3', 'title': 'By hand'}",
    '{"source": "orla_jobs", "id": "x", "id": 4, "title": true} # resent',
]


def generate_tables(seed: int = 7) -> dict[tables.Table, Rows]:
    rng = random.Random(seed)
    return (
        silver(rng)
        | pages(rng)
        | {tables.VACANCIES_RAW: bronze(rng), tables.VACANCY_LOG: log(rng)}
    )


def posting(vacancy_id: object, source: str = "orla_jobs", **columns: object) -> dict:
    """Build a Silver posting with only the non-nullable columns and the given ones."""
    key = {
        "vacancy_uid": digest(source, str(vacancy_id)),
        "source": source,
        "vacancy_id": str(vacancy_id),
    }
    lineage = {
        "bronze_kafka_topic": "vacancies.raw",
        "bronze_kafka_partition": 0,
        "bronze_kafka_offset": 0,
    }
    return (
        key
        | lineage
        | {"bronze_ingested_at": STORED_AT, "silver_processed_at": STORED_AT}
        | columns
    )


def make_bronze_row(offset: int, payload: dict | str | None, **columns: object) -> dict:
    """Build a Bronze row whose Kafka timestamp is ``offset`` minutes after ``STORED_AT``."""
    return {
        "kafka_topic": "vacancies.raw",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": STORED_AT + timedelta(minutes=offset),
        "kafka_timestamp_type": 0,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        "ingested_at": STORED_AT + timedelta(1),
    } | columns


def silver(rng: random.Random, size: int = 240) -> dict[tables.Table, Rows]:
    pick = rng.choice
    companies = [
        {
            "company_key": digest(SOURCES[n % 6], str(n)),
            "source": SOURCES[n % 6],
            "source_company_id": n,
            "name": pick(
                [None, " ", "Agency", "AGENCY", f"Firm {n}", f"Firm {n}", f"Firm {n}"]
            ),
            "url": pick([None, f"chain {n // 2}", f"chain {n // 2}"]),
            "site": f" Chain\t{(n + 1) // 2}",
            "last_seen_at": STORED_AT + timedelta(pick([0, 0, 400])),
            "silver_processed_at": STORED_AT,
        }
        for n in range(40)
    ]
    company_keys = [
        None,
        "dangling",
        *(company["company_key"] for company in companies),
    ]

    def random_date() -> date:
        return date(2026, 3, 1) - timedelta(
            pick([-9, 0, 1, 2, 7, 7, 8, 30, 31, 90, 91, 211, 212, 365, 366, 4000])
        )

    postings = [
        posting(
            n,
            pick(SOURCES),
            title=pick([None, "Senior Clerk", "SENIOR clerk", "Cook"]),
            description_text=pick(
                [None, "Ведём УЧЁТ", "ведём учёт", 'Say "hi"\\ \x01']
            ),
            company_key=pick([company_keys[2], pick(company_keys), pick(company_keys)]),
            date_posted=pick([None, random_date(), random_date()]),
            published_at=pick([None, BASE_TIME - timedelta.resolution, BASE_TIME]),
            valid_through=pick([None, random_date()]),
            remote=pick([None, True, False]),
            employment=pick([None, "full_time"]),
            qualification=pick([None, "Senior", "senior", "Junior", "Chief"]),
            human_city_names=pick([None, "Öskerby"]),
            short_geo=pick([None, "Lado"]),
            salary_from=pick([None, None, 0.0, 50_000.0, 99_999.5, 400_000.0, 3e8]),
            salary_to=pick([None, None, 0.0, 150_000.0]),
            salary_currency=pick([None, "RUR", "RUR", "rur", "USD", "unknown"]),
            salary_period=pick([None, "MONTH", "MONTH"]),
        )
        for n in range(size)
    ]
    postings[0]["vacancy_uid"] = "not a hash"
    rows_by_table = {tables.VACANCIES: postings[:-5], tables.COMPANIES: companies}
    for kind in tables.ITEM_KINDS:
        item_counts = (
            [0, 1, 3, 3, 4, 5, 7, 12, 13, 24] if kind is tables.SKILL else [0, 1, 2]
        )
        rows_by_table[kind.dimension] = [
            {
                kind.key: digest(name.lower()),
                "normalized_name": name.lower(),
                "name": name,
            }
            for name in NAMES[:-1]
        ] + [{kind.key: "wrong", "normalized_name": "unused", "name": "Unused"}]
        rows_by_table[kind.links] = [
            {name: posting_row[name] for name in tables.POSTING_KEY}
            | {kind.key: digest(name.lower()), kind.position: index // 2 * 3}
            | ({"source": "mismatched"} if rng.random() < 0.03 else {})
            for posting_row in postings
            for index, name in enumerate(
                NAMES[:4]
                if rng.random() < 0.3
                else rng.sample(NAMES, pick(item_counts))
            )
        ]
    return rows_by_table


def bronze(rng: random.Random, size: int = 400) -> Rows:
    rows = []
    for n in range(size):
        header_pairs = [
            ("source", "venko_board"),
            ("source", rng.choice([None, "orla_jobs"])),
            ("schema_version", "1"),
        ]
        row = make_bronze_row(
            n + n // 50 * 30_000 + rng.choice([0, 0, 0, 2 * size]),
            _generate_payload(rng),
            kafka_partition=n // 300,
            kafka_timestamp=rng.choice(
                [
                    None,
                    *(
                        STORED_AT + timedelta(hours=hours)
                        for hours in range(-50, 900, 70)
                    ),
                ]
            ),
            event_key=rng.choice([None, "0", "1"]),
            headers=rng.choice(
                [
                    None,
                    [],
                    [{"key": key, "value": value} for key, value in header_pairs],
                ]
            ),
            ingested_at=datetime(2026, rng.randint(3, 6), 1, tzinfo=UTC)
            + timedelta(hours=rng.choice([-1, 0, 27])),
        )
        rows += [
            row,
            *rng.choice(
                [
                    [],
                    [],
                    [],
                    [row],
                    [row | {"ingested_at": row["ingested_at"] + timedelta(9)}],
                ]
            ),
        ]
    return rows


def log(rng: random.Random, size: int = 240) -> Rows:
    dead_letters = [
        *(
            json.dumps({"stage": "parse", "url": f"u/{n % 5}", "error": f"status {n}"})
            for n in range(8)
        ),
        *(
            '{"url": "u/never"}',
            '{"url": ""}',
            '{"url": 5}',
            '{"url": "u/1"',
            '[{"url": "u/1"}]',
            None,
        ),
    ]
    records = []
    for n in range(size):
        topic, value = (
            ("vacancies.errors", rng.choice(dead_letters))
            if n % 6 == 0
            else ("vacancies.raw", _generate_payload(rng))
        )
        sent_at = rng.choice(
            [
                None,
                *(datetime(2026, 6, day, 23, 30, tzinfo=UTC) for day in range(3, 12)),
            ]
        )
        records.append(
            {
                "topic": topic,
                "record_partition": n % 5 % 2,
                "record_offset": n,
                "record_timestamp": sent_at,
                "timestamp_type": 0 if sent_at else -1,
                "record_key": rng.choice([None, b"", "ключ".encode()]),
                "record_value": value and value.encode(),
                "headers": rng.choice(
                    [
                        None,
                        [],
                        [{"key": "source", "value": value} for value in (b"a", None)],
                    ]
                ),
            }
        )
    return records


def pages(rng: random.Random, num_crawls: int = 40) -> dict[tables.Table, Rows]:
    pick = rng.choice
    anchors = [
        '<a class="vacancy-card__title-link" href="/vacancies/{}">x</a>',
        "<A title='a > b'\nHREF='/vacancies/{}/' CLASS='new  vacancy-card__title-link'>",
        '<a data-href="/promo" href=/vacancies/{}?a=1&amp;b=2 class=vacancy-card__title-link>',
        '<!-- <a class="vacancy-card__title-link" href="/vacancies/9{}"> -->',
        '<script>w(\'<a class="vacancy-card__title-link next_page" href="/vacancies/9{}">\')</script>',
        '<a class="vacancy-card__title-link-old" href="/vacancies/9{0}"><abbr class="next_page" href="{0}">',
    ]
    next_page_links = ['<a class="button next_page" href="">'] * 6 + [
        '<a class="next_page">'
    ]
    listings, postings = [], []
    for crawl_id in range(num_crawls):
        crawl_metadata = {
            "crawl_id": crawl_id,
            "fetched_at": STORED_AT + timedelta(crawl_id // 2),
        }
        for page_no in (number for number in range(1, 8) if rng.random() > 0.04):
            links = "".join(
                pick(anchors[:3] + anchors).format(rng.randrange(3)) for _ in range(4)
            )
            response = {
                "http_status": pick([200] * 30 + [399, 400, None]),
                "html": links + pick(next_page_links),
            }
            listings.append(
                {"page_id": len(listings), "page_no": page_no, "url": "list"}
                | crawl_metadata
                | response
            )
        for path in (
            f"{n}{suffix}"
            for n in range(3)
            for suffix in ("", "/", "?a=1&b=2")
            if rng.random() > 0.1
        ):
            response = {
                "http_status": pick([200] * 30 + [404, None]),
                "html": pick([_generate_posting_page(rng)] * 30 + [None]),
            }
            url = f"https://orla-jobs.example/vacancies/{path}"
            postings.append(
                {"page_id": len(postings), "url": url} | crawl_metadata | response
            )
    return {tables.LISTING_PAGES: listings, tables.VACANCY_PAGES: postings}


def _generate_payload(rng: random.Random) -> str | None:
    pick = rng.choice
    if rng.random() < 0.25:
        return pick(MALFORMED_PAYLOADS)
    source, vacancy_id = pick(
        [("orla_jobs", 0), *((pick(SOURCES[:3]), rng.randrange(40)) for _ in range(2))]
    )
    names = [
        None,
        "",
        " ",
        "vexo",
        " VEXO\t",
        "Vexo\xa0",
        "УЧЁТ",
        "New  Name",
        *NAMES[:6],
    ]
    document = _drop_absent_fields(
        source=pick([source, source, f" {source.upper()}\n"]),
        id=pick([str(vacancy_id), f" {vacancy_id}", vacancy_id]),
        url=f" u/{vacancy_id}",
        title=pick([ABSENT, "Cook", "Cook", " Cook\x0b", "Cook  🙂"]),
        company=pick(
            [
                None,
                {},
                {"id": vacancy_id % 7, "name": pick(["Firm", None])},
                {"name": " AGENCY"},
                {"site": "S"},
            ]
        ),
        date_posted=pick(
            [ABSENT, "", "2026-02-22", " 2026-05 ", "2026-02-30", "soon", "01.02.2026"]
        ),
        published_at=pick(
            [
                None,
                "2026-03-01T01:00:00+03:00",
                "2026-03-01T01:00:00",
                "2026-03-01T01:00:00.25Z",
                "now",
            ]
        ),
        remote=pick([None, True, True, True, False]),
        salary=pick(
            [
                ABSENT,
                ABSENT,
                None,
                {"salary_from": 0, "salary_to": 1.5, "currency": " RUR "},
            ]
        ),
        description_text=pick([None, "two\r\n lines"]),
        unknown=[{"id": 1}],
        **{
            kind.plural: pick([None, rng.choices(names, k=rng.randrange(7))])
            for kind in tables.ITEM_KINDS
        },
    )
    return json.dumps(document, ensure_ascii=pick([True, False]))


def _generate_posting_page(rng: random.Random) -> str:
    def pick(*common: object, rare: tuple = ()) -> object:
        return rng.choice(rare if rare and rng.random() < 0.02 else common)

    def random_text() -> object:
        non_strings = (0, False, [], {}, 7, True, ["a"])
        return pick(
            ABSENT, None, "", " Text ", "0", "false", "[]", 'Учёт "1"', rare=non_strings
        )

    def random_amount() -> object:
        return pick(ABSENT, None, 0, 0.0, 1500, 2.5, 1e21, rare=("much", "", [1]))

    def random_date() -> object:
        return pick(
            ABSENT, None, "2026-06-07", rare=("", "2026-02-30", "2026-06", "soon", 5)
        )

    def random_titles() -> object:
        return pick(
            ABSENT,
            [],
            [_drop_absent_fields(title=random_text()) for _ in range(3)],
            rare=(None, "a", {}, ["a"], [None], [[]]),
        )

    def random_location() -> object:
        field_names = ("addressCountry", "addressRegion", "addressLocality")
        address_fields = {
            name: pick(random_text(), 5, {"name": pick("Lado", "", None)})
            for name in field_names
        }
        return pick(
            None,
            "Lado",
            *(
                _drop_absent_fields(
                    address=pick(random_text(), _drop_absent_fields(**address_fields)),
                    name=random_text(),
                )
                for _ in range(4)
            ),
        )

    published_at = pick(
        None,
        *(f"2026-06-07T01:02:03{suffix}" for suffix in ("+05:30", ".25Z", "")),
        rare=("", "now"),
    )
    salary = _drop_absent_fields(
        **{"from": random_amount()},
        to=random_amount(),
        currency=random_text(),
        formatted=random_text(),
    )
    vacancy = _drop_absent_fields(
        id=pick(ABSENT, None, 0, "", 17, "A-1", rare=([1], {"a": 1})),
        description=pick(random_text(), *DESCRIPTIONS),
        company=pick(
            ABSENT,
            None,
            _drop_absent_fields(
                id=pick(None, 0, 3_000_000_000, rare=("x", 1.5, 2**70))
            ),
        ),
        publishedDate=pick(
            None, _drop_absent_fields(date=published_at, title=random_text())
        ),
        remoteWork=pick(ABSENT, None, True, False, rare=("partly", [])),
        salaryQualification=pick(None, _drop_absent_fields(title=random_text())),
        salary=pick(ABSENT, None, {}, {"other": None}, salary),
        skills=random_titles(),
        divisions=random_titles(),
        **{
            name: random_text()
            for name in (
                "title",
                "employment",
                "employmentType",
                "humanCityNames",
                "shortGeo",
            )
        },
        **{name: random_text() for name in ("qualification", "bannerDescription")},
    )
    links = ["/companies/a", "b/../c?d=/../", "//other.example/e", "http://f.example"]
    href = pick(ABSENT, None, "", *links, rare=(0, 3))
    company = _drop_absent_fields(
        name=random_text(),
        href=href,
        url=pick(None, _drop_absent_fields(href=random_text())),
    )
    ssr_state = _drop_absent_fields(
        vacancy=pick(*[vacancy] * 9, ABSENT, rare=(None, [])),
        company=pick(company, ABSENT, rare=(None, "a")),
    )
    salary_value = _drop_absent_fields(
        minValue=random_amount(),
        maxValue=random_amount(),
        value=random_amount(),
        unitText=random_text(),
    )
    json_ld = _drop_absent_fields(
        identifier=pick(ABSENT, _drop_absent_fields(value=pick(None, "", "55", 56))),
        description=pick(random_text(), *DESCRIPTIONS),
        hiringOrganization=pick(
            ABSENT,
            _drop_absent_fields(name=random_text(), sameAs=random_text()),
            rare=(None, "Firm"),
        ),
        jobLocation=pick(
            ABSENT,
            random_location(),
            [random_location(), random_location(), random_location()],
        ),
        baseSalary=pick(
            ABSENT,
            None,
            {},
            _drop_absent_fields(
                currency=random_text(), value=pick(salary_value, salary_value, ABSENT)
            ),
        ),
        datePosted=random_date(),
        validThrough=random_date(),
        **{
            name: random_text()
            for name in ("title", "employmentType", "jobLocationType")
        },
    )

    def render_script_tag(attributes: str, document: dict) -> str:
        valid_json = json.dumps(document, indent=pick(None, 1)).replace("</", "<\\/")
        malformed = (
            " ",
            valid_json[:-1],
            f"{valid_json} x",
            f"{valid_json}, 1",
            "{'a': 1}",
            "null",
            f"[{valid_json}]",
            '"a"',
        )
        content = pick(
            *[valid_json] * 40, "", "", '{"title": 1, "title": "Last"}', *malformed
        )
        return pick(*[f"<SCRIPT {attributes}>{content}</script >"] * 9, "")

    return "".join(
        [
            '<!-- <script type="application/ld+json">[</script> --><script type="application/json">{}</script>',
            render_script_tag("id=job TYPE='application/ld+json'", json_ld),
            '<p title="<script type=application/json data-ssr-state=true>">1 < 2</p>',
            render_script_tag('data-ssr-state=true type="application/json"', ssr_state),
            pick("", '<script type="application/ld+json">{"title": "Second"}</script>'),
        ]
    )


def _drop_absent_fields(**fields: object) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}
