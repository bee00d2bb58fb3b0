"""Small source tables of edge-case values. All content is synthetic, including the corrupted text."""

import random
from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import utc
from vitrine.sources.tables import SCHEMAS

NAMES = [
    "Aloe Vera Gel",
    "ALOE VERA GEL ",
    "Rose Oil Serum",
    "Crème Mica",
    "Cre\u0300me Mica 50 ML",
    "Zinc  Oxide Balm",
    "Acme Rose Oil Serum 1.5g",
    "Dr. Who Talc",
    "dr who\ttalc",
    "Combination 100%",
    "a\\b \N{LOTION BOTTLE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "",
    None,
]
BRANDS = ["Acme", "ACME", "Dr. Who", "", None]
PATTERNS = [
    "acme",
    "acme",
    "acme rose",
    "natio",
    "dr%talc",
    "dr_ who",
    "Aloe",
    "mic\N{CYRILLIC SMALL LETTER A}",
    "a\\b",
    "(",
    None,
]
TYPES = ["Gel", "GEL", "gel ", "Serum", "Balm", "Crème", "", None]
BASE_INGREDIENTS = [
    "Water",
    "Glycerin",
    "Aloe Vera",
    "Rose Oil",
    "Mica",
    "Urea",
    "Zinc Oxide",
    "Methylparaben",
    "Linalool",
]
EXTRA_INGREDIENTS = [
    "Alcohol Denat.",
    "Talc*",
    " WATER",
    "1,2-Diol",
    "",
    " ",
    "\xa0Mica",
    "Mica\t",
    "\nUrea",
    "\x0bUrea",
    "Glycerine",
    "Fragrance Sulfate",
    "Formaldehyde",
    "Éther",
    "Aloe Vera Juice",
    'Say "Clay"',
    "NA",
    "Rose\r\nWax",
]
MALFORMED_LISTS = [
    None,
    "",
    "water",
    ",water",
    "*, water",
    "[]",
    "water,",
    " ,",
    ". , .",
    "see pack; ask staff",
]
PRICES = [
    10.0,
    10.0,
    12.5,
    20.0,
    35.0,
    1.005,
    2.675,
    0.0,
    0.004,
    -3.0,
    9999999.999,
    99999999.995,
    1e300,
    nan,
    inf,
    None,
]
PRICE_TEXTS = [
    "£10.00",
    "£11",
    "£10.99",
    "£9.00",
    "£1,234.565",
    "£4.",
    "-5",
    ".5",
    "£0",
    "£5\n",
    "£5 ",
    "£٣",
    "free",
    "1.2.3",
    ".",
    "",
    "123456789",
    "99999999.995",
    None,
]
DAYS = [
    "2022-01-31",
    "2022-02-28",
    "2022-06-23",
    "2022-06-30",
    "2022-07-01",
    "2022-12-31",
    "2023-01-01",
    "2023-02-01",
]
BAD_DAYS = [
    "2022-02-30",
    "2022-1-5",
    "2022-01-05 ",
    "2022-01-05\n",
    "05/01/2022",
    "0000-01-01",
    "2099-01-01",
    "",
    None,
]
MONTH = timedelta(hours=720)
FIRST_LOAD = utc("2022-06-30 23:59:59.999999")
LOADS = [
    FIRST_LOAD,
    utc("2022-07-01"),
    FIRST_LOAD + MONTH,
    utc("2022-07-01") + 2 * MONTH,
    utc("2023-01-01 00:30"),
    utc("2023-02-08 23:00"),
    utc("2023-02-09 01:00"),
    utc("2022-01-31 12:00"),
]

LANDING = {
    ("sales_data", "plain.csv"): [
        "Sales Person,Country,Product,Date,Amount ($),Boxes Shipped",
        'Ann,UK,"Gel, ""new""",2022-01-01,1.50,3',
        'Ann,UK,"Gel, ""new""",2022-01-01,1.50,3',
        "",
        " ",
        "Bo,NA",
        '"NA", NA,"",2099-01-01,twelve,1.0',
        "a,b,c,d,1e3,+1",
        "a,b,c,d,-0.5,1234567890123456789",
        ",,,,,",
    ],
    ("sales_data", "turned.csv"): [
        "\ufeff",
        '\ufeff"BOXES - shipped", Preço (£) ,Country',
        "7,1,UK",
        '"8",2.5',
    ],
    ("sales_data", "wide.csv"): ["Country,Product", "UK,Gel", "UK,Gel,"],
    ("sales_data", "blank.csv"): [""],
    ("sales_data", "header.csv"): ["Country,Amount"],
    ("sales_data", "torn.csv"): ['Country,"Amount', "UK,1"],
    ("cosmetics_products", "good.csv"): [
        "Name,Price,Ingredients,%",
        'Gel,-1,"a,\r\nb"',
        ',2,"a, c",x',
    ],
    ("cosmetics_products", "stray.csv"): ["Name,name", '5" jar,x'],
    ("ingredient_inventory", "mixed.csv"): [
        "Ref. No,INCI name",
        "1,a",
        '2,"b"c',
        "3,c,",
        '4,"d',
        '"5","e,f"',
        "x",
    ],
    ("annex_ii", "twice.csv"): ["INCI name,INCI NAME*", "a,b"],
    ("annex_v", "limits.csv"): [
        "Entry No.,Max. percent (%),Conditions",
        '12a,0.5,"one\ntwo"',
        "13,None,null",
    ],
    ("notes", "stray.csv"): ["a,b", "1,2"],
}


def build(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows from small value pools so that repeated keys, ties and exact duplicates are frequent."""
    rng = random.Random(seed)

    def sample_rows(count: int, **value_pools) -> list[dict]:
        rows = [
            {
                name: pool() if callable(pool) else rng.choice(pool)
                for name, pool in value_pools.items()
            }
            for _ in range(count)
        ]
        return rows + rows[: count // 10]

    def sample_ingredients() -> list[str]:
        return rng.sample(BASE_INGREDIENTS, rng.randint(4, 8)) + rng.choices(
            EXTRA_INGREDIENTS, k=rng.randint(0, 3)
        )

    def make_cosmetics_ingredients() -> str | None:
        return (
            rng.choice(MALFORMED_LISTS)
            if rng.random() < 0.15
            else ", ".join(sample_ingredients())
        )

    def make_skincare_ingredients() -> str | None:
        return (
            rng.choice(MALFORMED_LISTS)
            if rng.random() < 0.15
            else "['" + "', '".join(sample_ingredients()) + "']"
        )

    names = [
        *NAMES,
        *(f"{word} No {number}" for word in ("Mica", "Plain") for number in range(40)),
    ]
    skin_type_flags = dict.fromkeys(
        ("combination", "dry", "normal", "oily", "sensitive"), [0, 1, 1, 2, None]
    )
    ranks = [0.0, 1.0, 3.95, 4.0, 4.45, 4.5, 4.7, 5.0, 5.1, 1e-4, 1.25e7, nan, None]
    cosmetics = dict(
        label=TYPES,
        brand=BRANDS,
        name=names,
        price=PRICES,
        rank=ranks,
        ingredients=make_cosmetics_ingredients,
    )
    skincare = dict(
        product_name=names,
        product_type=TYPES,
        clean_ingreds=make_skincare_ingredients,
        product_url=[*"abcdefg", None],
    )
    sales = {
        "sales_person": ["Ann", "ann", "Bo", "", None],
        "country": ["UK", "UK", "uk ", "", None],
        "product": [
            *NAMES[:3] * 4,
            *NAMES,
            "Plain No 1",
            "Unlisted",
            " rose oil serum",
        ],
        "date": [*DAYS * 4, *BAD_DAYS],
        "amount": [*PRICES, 10.1, 30.0, 50.0, 50.0, 9999999999.999, 1e10],
        "boxes_shipped": [0, 1, 1, 2, 3, 7, 10**12, -1, None],
    }
    lineage = {"source_file": ["a.csv", "A.csv", "b.csv", ""], "loaded_at": LOADS}
    inci_names = [
        *BASE_INGREDIENTS,
        *(name.upper() + ". " for name in BASE_INGREDIENTS),
        "Talc",
        "Oil",
        "1,2-Diol",
        "Ether",
        "*",
        "",
        None,
    ]
    redelivered_sales = sample_rows(
        60,
        **{name: pool[:1] for name, pool in sales.items()}
        | {"boxes_shipped": range(20)},
        **lineage,
    )
    attempts = sample_rows(
        300,
        table_name=["sales", "Sales"],
        source_file=["north/a/b.csv", "loose.csv", "/x.csv"],
        rows_loaded=[0, 49, 50, 100, 100, 100, 200, 201, 2**31 - 1, None],
        status=["SUCCESS"] * 6 + ["SKIPPED", "FAILED", "success"],
        loaded_at=LOADS,
    )
    attempts.append(
        {
            "table_name": "never",
            "source_file": "never.csv",
            "status": "FAILED",
            "loaded_at": FIRST_LOAD,
        }
    )
    return {
        "cosmetics_products": sample_rows(
            260, **cosmetics, **skin_type_flags, **lineage
        ),
        "cosmetics_enrichment": sample_rows(40, **cosmetics, **skin_type_flags),
        "skincare_products": sample_rows(120, **skincare, price=PRICE_TEXTS, **lineage),
        "skincare_enrichment": sample_rows(30, **skincare, brand=BRANDS, price=PRICES),
        "sales_data": sample_rows(900, **sales, **lineage) + redelivered_sales,
        "sales_enrichment": sample_rows(20, **sales),
        "brand_mapping": [
            {"pattern": pattern, "brand": rng.choice(BRANDS)} for pattern in PATTERNS
        ],
        "label_mapping": sample_rows(
            10,
            source=["cosmetics", "skincare", "other"],
            raw=[*TYPES, "Mask"],
            standard=TYPES,
        ),
        "ingredient_inventory": sample_rows(
            50,
            ref_no=[1, 2, None],
            inci_name=inci_names,
            registry_no=[
                "1",
                "1/2",
                " 2 / 3",
                "4/",
                "5",
                "6",
                "-",
                "-/ -",
                "",
                None,
                None,
                None,
            ],
            restriction=["x", "X", None],
            functions=[
                "COLORANT",
                "Preservative , colorant",
                "HAIR COLORANT",
                "",
                None,
            ],
            update_date=[
                "01/02/2020",
                "02/01/2020",
                "31/02/2021",
                "1/2/2022",
                "2023-01-01",
                None,
            ],
        ),
        "ingredient_annexes": sample_rows(
            24,
            annex=["II", "III", "IV", "V"],
            entry_no=["1", "1a", None],
            inci_name=inci_names,
            max_percent=[0.5, 5.0, None],
        ),
        "landing_records": [
            {
                "feed": feed,
                "file_name": name,
                "record_no": record_no,
                "record_text": text,
            }
            for (feed, name), texts in LANDING.items()
            for record_no, text in reversed(list(enumerate(texts, 1)))
        ],
        "ingestion_log": [
            {**attempt, "id": attempt_id} for attempt_id, attempt in enumerate(attempts)
        ],
    }


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all source tables as Parquet files. Any table missing from `tables` is written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
