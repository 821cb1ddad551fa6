"""Edge-case and dirty test data. The malformed texts, pages and requests are synthetic."""

import json
import random
from datetime import timedelta

from tests.tables import (
    DEFAULT_ROWS,
    entry,
    make_feed_xml,
    parse_utc_timestamp,
    make_page,
    paper,
    make_request,
)

DOMAINS = ["hep-ex", "cs.AI", "cs.SI", "math-ph", "math.PR", "nlin"]
PHRASES = (
    "dark matter|Higgs boson|machine learning|decay|decays|search|collision|spectra|axes|the|of|"
    "very good|not bad|isn't very good|barely usual|best|naïve|ill-posed|dark-matter|Dark\tmatter|"
    "dark of the matter|$x^2$|13 TeV|格子|dark\u00a0energy|x|lattice|graph|model|flow|jet|field"
).split("|")
NAMES = [
    "Ada",
    "ada",
    " Ada",
    "Bo",
    "Cy",
    "Dé",
    "",
    "Ω",
    "𝔘",
    None,
    *(f"N{n}" for n in range(60)),
]

PAGE_BODIES = [
    make_feed_xml(total=0),
    make_feed_xml(
        "<id>p1v1</id>",
        "<id>\n p1v1\t</id>",
        "<id> </id>",
        "<title>No id</title>",
        total=2,
    ),
    make_feed_xml(
        "<id>x1v1</id><published>2012-07-31T23:30:00-02:00</published>"
        "<title> Wrapped\n   &amp; spaced\u00a0</title>"
        "<summary>\n Keeps  its\nown &lt;gaps&gt; </summary>"
        "<author><name> Ren&#233; </name></author><author/><author><name> </name></author>"
        '<ext:primary_category term=" hep-ex "/><category term="hep-ex"/><category/>',
        "<id>x2v1</id><published>2012-02-31T10:00:00Z</published>"
        "<title><![CDATA[</feed>]]></title>",
        "<id>x3v1</id><published>2012-07-04T10:00:00</published><title/>",
        "<id>x4v1</id><published> 2012-08-01T00:30+01:00 </published>",
        "<id>x5v1</id><published>unknown</published>",
        total=" 5 ",
    ),
    make_feed_xml("<id>x1v1</id>", total="many") + "<!-- served from cache -->\n",
    "<feed/>",
    '<!DOCTYPE feed [<!ELEMENT feed ANY><!-- it\'s ]> --><!ENTITY unused "]>">]>'
    "<feed><entry><id>declared</id></entry></feed>",
    """<!DOCTYPE feed [<!-- <!ENTITY lab "hidden"> --><!ENTITY team 'the "&lab;" team'>"""
    '<!ENTITY lab "R&amp;D"><!ENTITY lab "later"><!ENTITY ada "<name>Ada</name>">]>'
    "<feed><entry><id>expanded</id><title>By &team;</title><author>&ada;</author>"
    '<summary><![CDATA[&lab;]]></summary><category term="&team;"/></entry></feed>',
    # Synthetic malicious XML: a recursive entity, an external entity (XXE) and billion laughs.
    *(
        f"<!DOCTYPE feed [{entities}]><feed><entry><id>&e9;</id></entry></feed>"
        for entities in (
            '<!ENTITY e9 "x&e9;">',
            '<!ENTITY e9 SYSTEM "file:///no/such/file">',
            '<!ENTITY e0 "x">'
            + "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9)),
        )
    ),
    '<f:feed xmlns:f="urn:example:feed"><f:entry><f:id>prefixed</f:id></f:entry></f:feed>',
    make_feed_xml(
        "<id>basic</id><published>20120704T100000Z</published>",
        "<id>comma</id><published>2012-07-04T10:00:00,5Z</published>",
        "<id>hour</id><published>20120704T23-0130</published>",
    ),
    make_feed_xml("<id>cut</id>")[:-9],
    make_feed_xml("<id>trailing</id>") + "junk",
    make_feed_xml("<id>twice</id>") * 2,
    "<feed><entry><id>one</id></entry></feed><feed></feed>",
    make_feed_xml("<id>crossed<b></id></b>"),
    make_feed_xml("<id>entity&nbsp;</id>"),
    "<feedback><entry><id>other root</id></entry></feedback>",
    "<html><body><feed></feed></body></html>",
    "Too many calls.",
    "",
    None,
]

_TREND = '{"domain": "cs", "plot_type": "word_trends"'
REQUEST_BODIES = [
    *(
        json.dumps({"domain": family, "plot_type": report, **extra_fields})
        for family in ("cs", "hep-ex", "math", "CS", None, 7)
        for report, extra_fields in (
            ("avg_authors", {"column": 3, "words": "ignored"}),
            ("word_trends", {}),
            ("bigram_trends", {}),
            (
                "word_trends",
                {"words": ["dark", "dark", "Dark", "dark matter"], "bigrams": 1},
            ),
            (
                "bigram_trends",
                {"bigrams": ["dark matter", "decay"], "column": "cleaned_title"},
            ),
        )
    ),
    *(
        _TREND + suffix
        for suffix in (
            ', "words": []}',
            ', "words": null}',
            ', "words": "decay"}',
            ', "words": ["decay", null]}',
            ', "words": ["decay", 1]}',
            ', "words": [["decay"]]}',
            ', "words": "[\\"decay\\"]"}',
            ', "words": ["\') OR 1=1 --"], "column": "cleaned_summary"}',
            ', "column": null}',
            ', "column": "title"}',
            ', "domain": "math"}',
            ', "extra": {"nested": [1, 2.5e3, true]}}\n ',
            ', "extra": NaN}',
            ', "extra": {"a": 1, "a": 2}}',
            ', "extra": [1e999, "\\\\", "\\""], "bigrams": {"a": 1, "a": 2}}',
            ', "words": {"a": 1, "a": 2}}',
            ', "words": ["\'", "\\u0064ecay", ""]}',
            ', "words": [1e999]}',
            ', "extra": "open}',
            ",}",
            "} trailing",
            "}]",
            '}, {"a": 0}',
            "",
        )
    ),
    '{"domain": "cs"}',
    '{"domain": "cs", "plot_type": "Word_Trends"}',
    '{"Domain": "cs", "plot_type": "avg_authors"}',
    "{'domain': 'cs', 'plot_type': 'avg_authors'}",
    '[{"domain": "cs", "plot_type": "avg_authors"}]',
    "{}",
    "null",
    '"text"',
    "domain=cs",
    "",
    None,
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_text(max_phrases: int) -> str | None:
        phrases = rng.choices(PHRASES, k=rng.randint(0, max_phrases))
        return maybe_null(
            "".join(phrase + rng.choice([" ", " ", "  ", ".\n"]) for phrase in phrases)
        )

    def random_list(values: list, max_size: int) -> list | None:
        return maybe_null(rng.choices(values, k=rng.randint(0, max_size)))

    def random_date() -> str | None:
        year = rng.choice([2009, 2019, 2021, 2022, 2022, 2023, 2023, 2024])
        return maybe_null(
            f"{year}-{rng.randint(1, 12):02}-{rng.choice([1, 15, 28]):02}"
        )

    def random_content() -> dict:
        return {
            "title": random_text(4),
            "summary": random_text(14),
            "primary_category": maybe_null(rng.choice(DOMAINS)),
            "categories": random_list([*DOMAINS, "hep-ex", "q-bio", "F.2.2", None], 4),
        }

    def random_id() -> str:
        return f"p{rng.randrange(120)}{rng.choice(['v1', 'v1', 'v1', 'v2', 'v9', 'v10', ''])}"

    def random_paper(paper_id: str | None) -> dict:
        return paper(
            paper_id,
            random_date(),
            rng.choice(DOMAINS),
            author=random_list(NAMES, 3),
            **random_content(),
        )

    papers = [random_paper(maybe_null(random_id())) for _ in range(200)]
    papers += [{**row, "domain": rng.choice(DOMAINS)} for row in rng.sample(papers, 50)]
    papers += [{**row, "slice_year": 2024} for row in rng.sample(papers, 10)]
    papers += [random_paper("crowdedv1") for _ in range(100)] + [
        paper("crowdedv1", "2022-02-02")
    ] * 30
    papers += [
        paper(
            f"team{n}",
            "2021-01-01",
            author=[f"N{k}" for k in range(20 * n, 20 * n + 50)],
        )
        for n in range(1, 5)
    ]
    papers += [
        paper(" ", title="\x0b", author=["Alone"]),
        paper("pair", author=["Yan", "Zed", "Yan"]),
    ]
    papers = [
        row for row in papers if (row["domain"], row["slice_year"]) != ("cs.AI", 2021)
    ]

    entries = []
    for delivery_id in rng.sample(range(1000), 180):
        names, published = random_list(NAMES, 3), random_date()
        entries.append(
            entry(
                delivery_id,
                "crowdedv2" if delivery_id % 3 == 0 else random_id(),
                published and f"{published}T{rng.choice(['00:00', '23:59'])}",
                updated=maybe_null(
                    parse_utc_timestamp("2025-03-02")
                    + timedelta(hours=12 * rng.randrange(140))
                ),
                fetched_at=parse_utc_timestamp("2025-06-01")
                + timedelta(hours=rng.randrange(40)),
                authors=names and [{"name": name} for name in names],
                **random_content(),
            )
        )
    entries += [
        entry(
            1000, "freshv1", "2021-12-31T23:59", title="Quux and zork", authors=[None]
        ),
        entry(
            1001,
            "freshv1",
            "2021-12-31T23:59",
            title="Zork",
            fetched_at=parse_utc_timestamp("2025-01-01"),
        ),
        entry(1002, "otherv1", None, title="Quux"),
    ]
    entries += rng.sample(entries, 20)

    pages = [
        make_page(index, body, fetch_id=index // 2)
        for index, body in enumerate(PAGE_BODIES)
    ]
    pages += [
        make_page(100, make_feed_xml("<id>late</id>"), http_status=None),
        make_page(101, make_feed_xml("<id>refused</id>"), http_status=503),
        make_page(102, make_feed_xml("<id>undated</id>"), query_month="soon"),
        make_page(
            103,
            make_feed_xml("<id>crowdedv1</id>", "<id>new</id>"),
            query_month="2022-02",
        ),
        make_page(104, make_feed_xml("<id>new</id>"), domain="a/b=c%", fetch_id=103),
    ]
    requests = [make_request(index, body) for index, body in enumerate(REQUEST_BODIES)]
    watch_terms = [
        "search",
        "higgs boson",
        "Decay",
        " decay",
        "dark  matter",
        "the",
        "absent",
        "",
        None,
    ]
    return {
        "papers": papers,
        "feed_entries": entries,
        "feed_pages": pages,
        "report_requests": requests + requests[:5],
        "load_plan": [
            *DEFAULT_ROWS["load_plan"],
            ("math.PR", 2022, 2023),
            ("nlin", 2023, 2020),
        ],
        "watch_terms": [
            *DEFAULT_ROWS["watch_terms"] * 2,
            *((term, "inbox") for term in [*watch_terms, "dark matter"]),
        ],
    }
