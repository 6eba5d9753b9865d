"""Generate small edge-case tables with nulls, duplicates, ties, boundary values and one skewed key.

All data, including the malformed CSV records, is synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import VALID_LINE, create_arrow_table
from tillbook import schemas

NO_BREAK_SPACE, WIDE_SPACE, WIDE_ONE, BEYOND_16_BITS = map(
    chr, (0xA0, 0x3000, 0xFF11, 0x1F381)
)

PRODUCT_CODES = [
    "10001",
    "10002",
    "10002A",
    "10002a",
    "10003",
    "10004",
    "10005",
    "GIFTSET",
    WIDE_ONE,
    BEYOND_16_BITS,
]
FEE_CODES = ["POST", "M", "m", "gift_01"]
CODES = [*["10001"] * 8, *PRODUCT_CODES, *FEE_CODES, "REBATE"]
CUSTOMERS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 10, 0, None, None]
COUNTRIES = [*["France"] * 6, "Spain", " Spain", 'Côte, "Nord"', "NA", "", "\t"]
DESCRIPTIONS = [
    "RED ENAMEL CAMPING MUG WITH LID",
    "RED ENAMEL CAMPING MUG WITH LIDS",
    "red enamel  camping mug with lid",
    f"{WIDE_SPACE}RED MUG{NO_BREAK_SPACE}",
    "RED MUG",
    '7" FRAME, OAK L\\R',
    "TWO\r\nLINES",
    "ROSÉ GLASS",
    "NA",
    WIDE_ONE,
    BEYOND_16_BITS,
    " ",
    "",
]
QUANTITIES = [*[1] * 8, *[2] * 6, 3, 5, 12, 0, -1, 10_000, 10_001]
PRICES = [
    *["2.5"] * 8,
    "0.125",
    "0.135",
    "0.5",
    "0.4999",
    "12.5",
    "12.51",
    "0",
    "-1",
    "1000",
    "1000.01",
]

# In UK local time, the second timestamp falls in a DST gap and the fourth in a DST overlap.
BASE_TIMESTAMPS = [
    "2011-01-31 23:30",
    "2011-03-27 01:10",
    "2011-07-01 00:00",
    "2011-10-30 01:30",
    "2011-11-08 12:00",
]
OFFSET_SECONDS = [
    0,
    0,
    0.5,
    60,
    3_600,
    3_600.25,
    3_601,
    7_200,
    86_400,
    86_401,
    2 * 86_400,
    30 * 86_400,
]
BOUNDARY_TIMESTAMPS = [
    "2010-12-01",
    "2010-11-30 23:59:59",
    "2011-12-09 23:59:59",
    "2011-12-10",
    "2011-09-01",
]

UNPARSEABLE_DATES = [
    "2011-02-30 10:00:00",
    "13/1/2011 9:00",
    "2011-02-10",
    " 2/10/2011 9:00",
    "2/10/2011 9:00\n",
    None,
]
NUMBER_FIELDS = [
    "2",
    "2",
    "2",
    "17.0",
    '"3"',
    "-0",
    "007",
    "NA",
    "",
    "9223372036854775807",
    "9223372036854775808",
]
BAD_NUMBER_FIELDS = ["17.5", "1e3", "+1", " 1", "1.", ".5", "two", WIDE_ONE, '"1\n"']
PRICE_FIELDS = [
    "2.5",
    "0.125",
    "1.250000",
    "99999999.9999",
    "100000000",
    "0.00001",
    "-1",
    "nan",
    '"0.135"',
]
TEXT_FIELDS = [
    "MUG",
    " MUG ",
    '"A, ""B"""',
    '"TWO\nLINES"',
    "L\\R\\",
    '""',
    '"None"',
    "n/a",
    "none",
    "12",
    "1.5",
]
MALFORMED_FIELDS = ['7" FRAME', '"OPEN', '"SHUT" ', "TWO\nLINES", "EXTRA,FIELD"]

# Join keys and months present on only one side of a join, and groups with an all-null column.
NULL_AMOUNTS = dict.fromkeys(["quantity", "unit_price", "line_total"])
UNMATCHED_ROWS = {
    "products": [
        {"stock_code": code}
        for code in ("only cancelled", "only unknown amounts", "never sold")
    ],
    "invoices": [
        {
            "invoice_no": "no items",
            "customer_id": 70,
            "country": "Chile",
            "invoice_date": "2010-06-15",
        },
        {"invoice_no": "latest", "customer_id": None, "invoice_date": "2012-03-20"},
        {"invoice_no": "same", "customer_id": 71},
        {"invoice_no": "moves", "customer_id": 72, "invoice_date": "2010-08-15"},
    ],
    "invoice_items": [
        {"invoice_no": "same"},
        {"invoice_no": "moves", "line_total": "0"},
    ],
    "cancellation_items": [
        {
            "customer_id": 73,
            "stock_code": "only cancelled",
            "quantity": -1,
            "invoice_date": "2012-05-01",
        },
        {
            "customer_id": 74,
            "stock_code": "only unknown amounts",
            "invoice_date": "2012-07-01",
        }
        | NULL_AMOUNTS,
    ],
    "staged_lines": [
        {"invoice_no": "same", "customer_id": 71},
        {"invoice_no": "moves", "stock_code": "post", "invoice_date": "2010-09-15"},
        {
            "invoice_no": "undated",
            "stock_code": "Gift_02",
            "invoice_date": None,
            "country": None,
        }
        | NULL_AMOUNTS,
    ],
    "staged_cancellations": [
        {"country": "Peru", "invoice_date": "2012-07-01"} | NULL_AMOUNTS
    ],
    "raw_lines": [
        {"stock_code": "only written off", "description": None, "quantity": -3}
    ],
    "arriving_lines": [{"batch_id": 999, "description": None}],
}


def write_edge_case_tables(output_dir, seed, scale=1):
    """Write every input table to `output_dir` and return its path. A scale of 0 produces empty tables."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_scaled(count, factory):
        return [factory() for _ in range(count * scale)]

    def add_duplicates(rows):
        return rows + rows[: len(rows) // 5] + rows[:1] * (len(rows) // 4)

    def deduplicate(rows):
        return list({tuple(row.values()): row for row in rows}.values())

    def inject_nulls(row, exclude=()):
        return {
            name: None if name not in exclude and rng.random() < 0.06 else value
            for name, value in row.items()
        }

    def make_timestamp():
        if rng.random() < 0.1:
            return datetime.fromisoformat(choice(BOUNDARY_TIMESTAMPS))
        return datetime.fromisoformat(choice(BASE_TIMESTAMPS)) + timedelta(
            seconds=choice(OFFSET_SECONDS)
        )

    def make_header(invoice_no):
        return {
            "invoice_no": invoice_no,
            "invoice_date": make_timestamp(),
            "customer_id": choice(CUSTOMERS),
            "country": choice(COUNTRIES),
        }

    def make_line(header, sign=1):
        header = make_header(header["invoice_no"]) if rng.random() < 0.05 else header
        quantity = sign * choice(QUANTITIES)
        price = Decimal(choice(PRICES))
        discrepancy = Decimal(choice(["0", "0", "0", "0", "0", "0.01", "-0.02"]))
        return header | {
            "stock_code": choice(CODES),
            "description": choice(DESCRIPTIONS),
            "quantity": quantity,
            "unit_price": price,
            "line_total": round(quantity * price, 2) + discrepancy,
            "has_customer": header["customer_id"] is not None,
            "invoice_month": f"{header['invoice_date']:%Y-%m}",
        }

    def make_cancellation():
        return make_line(make_header(f"C{rng.randrange(30):06d}"), sign=-1)

    def make_raw_line():
        row = (
            make_cancellation()
            if rng.random() < 0.15
            else make_line(choice(staged_headers))
        )
        invoice_no = row["invoice_no"]
        ts = row["invoice_date"]
        invoice_no_variants = [
            f" {invoice_no}\n",
            f"c{invoice_no}",
            invoice_no[1:],
            WIDE_ONE + invoice_no[1:],
            *[invoice_no] * 14,
        ]
        date_variants = [
            f"{ts:%Y-%m-%d %H:%M:%S}",
            f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M}",
        ]
        code = choice(["", *[f"{row['stock_code']} "] * 2, *[row["stock_code"]] * 20])
        raw_fields = {
            "invoice_no": choice(invoice_no_variants),
            "stock_code": code,
            "invoice_date": choice(date_variants * 20 + UNPARSEABLE_DATES),
        }
        return inject_nulls(row | raw_fields)

    def add_batch_metadata(row):
        batch_id = rng.randrange(len(arrival_times))
        return row | {"batch_id": batch_id, "received_at": arrival_times[batch_id]}

    def make_csv_record():
        integers = NUMBER_FIELDS * 6 + BAD_NUMBER_FIELDS
        strings = TEXT_FIELDS * 10 + MALFORMED_FIELDS
        fields = [
            choice(values)
            for values in (
                strings,
                strings,
                strings,
                integers,
                strings,
                PRICE_FIELDS,
                integers,
                strings,
            )
        ]
        return ",".join(fields[: choice([0, 7, *[8] * 20])])

    headers = [make_header(f"{number:06d}") for number in range(90)]
    staged_headers = headers[70:75] + [
        make_header(f"{number:06d}") for number in rng.sample(range(75, 140), 40)
    ]
    arrival_times = [make_timestamp() for _ in range(120)]
    items = add_duplicates(
        generate_scaled(
            700,
            lambda: make_line(
                headers[0] if rng.random() < 0.2 else choice(headers[:85])
            ),
        )
    )
    cancellations = add_duplicates(
        generate_scaled(
            200,
            lambda: inject_nulls(
                make_cancellation(), exclude=["invoice_no", "has_customer"]
            ),
        )
    )
    staged_lines = generate_scaled(
        250,
        lambda: inject_nulls(
            make_line(choice(staged_headers)),
            exclude=["invoice_no", "description", "has_customer"],
        ),
    )
    files = [
        ("only_header.csv", 0),
        ("small.csv", 2),
        ("large.csv", 300),
        ("other.csv", 40),
    ][: 4 * scale]
    records = [
        (name, index + 1, make_csv_record())
        for name, size in files
        for index in range(size + 1)
    ]

    tables = {
        "raw_lines": add_duplicates(generate_scaled(400, make_raw_line)),
        "arriving_lines": [
            add_batch_metadata(row)
            for row in add_duplicates(generate_scaled(300, make_raw_line))
        ],
        "csv_records": [(index, *fields) for index, fields in enumerate(records)],
        "staged_lines": deduplicate(
            staged_lines
            + [row for row in items if row["invoice_no"] in ("000050", "000051")]
        ),
        "staged_cancellations": deduplicate(
            cancellations[:60] + generate_scaled(150, make_cancellation)
        ),
        "suspect_lines": add_duplicates(
            generate_scaled(
                200,
                lambda: inject_nulls(
                    make_line(choice([*staged_headers, make_header("12345\n")]))
                ),
            )
        ),
        "customers": [(customer_id,) for customer_id in (0, 1, 2, 3, 4, 99)][
            : 6 * scale
        ],
        "products": [
            (code, choice([*DESCRIPTIONS, None]), int(code in (*PRODUCT_CODES, "m")))
            for code in (PRODUCT_CODES + FEE_CODES) * bool(scale)
        ],
        "invoices": [
            header
            for header in headers * bool(scale)
            if header["invoice_no"] not in ("000007", "000008")
        ],
        "invoice_items": items,
        "cancellation_items": cancellations,
    }
    for name, rows in tables.items():
        rows += [
            VALID_LINE | override for override in UNMATCHED_ROWS.get(name, []) if scale
        ]
        rng.shuffle(rows)
        pq.write_table(
            create_arrow_table(schemas.DECLARED_TABLES[name], rows),
            output_dir / f"{name}.parquet",
        )

    def make_column(data_type, values):
        return pa.array(
            generate_scaled(150, lambda: choice([*values, None])), data_type
        )

    doubles = [0.0, -0.0, 0.05, 1.0, 50.0, 50.5, 100_000.0, float("nan"), float("inf")]
    timestamps = [make_timestamp() for _ in range(20)]
    events = {
        "ts": make_column(pa.timestamp("us"), timestamps),
        "value": make_column(pa.float64(), doubles),
        "props.kind": make_column(pa.string(), DESCRIPTIONS),
        "copies": make_column(pa.int64(), []),
    }
    lineitem = {
        "l_orderkey": make_column(pa.int64(), range(40)),
        "l_linenumber": make_column(pa.int32(), range(3)),
        **{
            name: make_column(pa.float64(), doubles)
            for name in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
        },
        "l_returnflag": make_column(pa.string(), ["A", "", WIDE_SPACE]),
        "l_linestatus": make_column(pa.string(), ["O", "o", "O\n", "É", "OF"]),
        "l_shipdate": make_column(pa.timestamp("us"), timestamps),
    }
    pq.write_table(pa.table(events), output_dir / "events.parquet")
    pq.write_table(pa.table(lineitem), output_dir / "lineitem.parquet")
    return str(output_dir)
