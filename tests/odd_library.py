"""A small library dataset of edge cases and malformed rows.

All data is synthetic, including the people, their addresses and card numbers, and the malformed text.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from lendhouse import schemas
from lendhouse.schemas import LOAN, RENEWAL, RETURN
from tests.support import make_arrow_table

MISSING_VALUES = [None, "", " ", "None", " nan ", "NaN"]
NUMBERS = [
    "7",
    " 12 ",
    "41.0",
    "-320.0",
    "007",
    "12.5",
    "12b",
    "1e3",
    "+5",
    "5\n",
    "٣",
    "2147483648",
    "9" * 20,
]
DATES = [
    "03.04.1990",
    "3/4/1990",
    "12/25/1990",
    "1955-7-1 08:00",
    "2001/10/01",
    "2-10-2001",
    "29.2.2000",
    "1.10.2027",
    "10.10.1582",
    "31.02.1990",
    "1.2.90",
    "1.1.0000",
]
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2023, 10, 1),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 9, 3),
    datetime(2024, 10, 1),
    None,
]
INVALID_TIMES = [
    "2024-10-05 24:00:00",
    "2024-02-30 10:00:00",
    "2024-10-5 10:00:00",
    "2024-10-05T10:00:00",
    "None",
]
CUSTOMER_IDS = [*range(24), 2**53 + 1, -1, None]
COPY_IDS = [*range(64), 2**63 - 1, None]
CUSTOMER_CHOICES = {
    "customer_no": NUMBERS,
    "first_name": ["Ida", " Max "],
    "middle_name": ["Ferdinand", "NAN"],
    "last_name": ["Beispiel", 'Mu"ster'],
    "salutation": ["Fr.", "Hr. Dr.", "fr.", "Frau"],
    "postcode": ["1067", "01067", "80331", " 4109", "123456", "😀1"],
    "street": ["Am Markt 5", "Ringweg 12a", "Weg  1 2", "12", "Weg 3\n"],
    "house_number": NUMBERS + MISSING_VALUES,
    "email": [
        f"{name}{number}@example.org"
        for name in ("a", "A", "ä", "Ä")
        for number in range(2)
    ],
    "phone": ["0000 111"],
    "gender": ["w", "M ", "divers"],
    "birth_date": DATES,
    "occupation": ["Kauffrau, Einzelhandel"],
    "honorific": ["Dr."],
    "id_card_no": [f"X{number}" for number in range(200)],
    "id_card_valid_to": DATES,
}


def write(output_dir):
    rng = random.Random(5)
    log = _generate_loan_log(rng)
    inventory = _generate_inventory(rng)
    seqs = [row[0] for row in log] + [-7, None]
    amounts = [Decimal("24.00"), Decimal("-1.50"), None]
    dates = [
        None,
        date(2019, 12, 31),
        date(2023, 1, 1),
        date(2024, 9, 30),
        date(2024, 10, 1),
        date(2026, 5, 5),
    ]
    receipt_types = ["Mahnung", "mahnung", "Versand", None]

    def generate_rows(count, *choices):
        return [
            (3 * i, *[rng.choice(values) for values in choices]) for i in range(count)
        ]

    def with_duplicates(rows):
        return rows + rng.sample(rows, 8)

    tables = {
        schemas.LOAN_TRANSACTIONS: log,
        schemas.TOPIC_MESSAGES: _messages(rng, log),
        schemas.INVENTORY: inventory,
        schemas.EXISTING_CUSTOMERS: [
            (row_no, rng.choice(CUSTOMER_IDS), *_generate_customer(rng))
            for row_no in range(-5, 55)
        ],
        schemas.BOOK_RATINGS: generate_rows(
            200,
            CUSTOMER_IDS,
            [*range(12), 99, None],
            [*range(12), None],
            [" gut; sehr\n", *MISSING_VALUES],
        ),
        schemas.CSV_LINES: _generate_delivery(rng, inventory),
        schemas.TIER_PRICES: [
            (1, "Standard", Decimal("24.00"), Decimal("2.50")),
            (2, "Jugend", Decimal("0.00"), Decimal("0.50")),
            (3, "Ehrenkarte", None, None),
        ],
        schemas.MEMBERSHIPS: with_duplicates(
            [
                row[1:]
                for row in generate_rows(
                    50, range(28), [1, 2, 3, 9, None], dates, dates
                )
            ]
        ),
        schemas.FEE_RECEIPTS: with_duplicates(
            generate_rows(50, CUSTOMER_IDS, dates, amounts)
        ),
        schemas.LOAN_RECEIPTS: with_duplicates(
            generate_rows(60, seqs, dates, amounts, receipt_types)
        ),
        schemas.SHIPMENTS: with_duplicates(
            generate_rows(60, seqs, ["P1", None], dates, dates, amounts)
        ),
    }
    tables[schemas.TOPIC_MESSAGES] += _make_messages_with_semicolons(inventory)
    tables[schemas.BOOK_HOLDS] = with_duplicates(_generate_holds(rng, log, inventory))
    for table, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(table.schema, rows), output_dir / f"{table.name}.parquet"
        )


def _generate_loan_log(rng):
    """Generate visits with missing, duplicate and misdated events, skewed towards customer 17 and copy 1."""
    events = []
    for visit in range(160):
        loaned_at = datetime(2022, 9, 20) + timedelta(hours=110 * visit)
        customer_id = rng.choice(
            [17, rng.choice(CUSTOMER_IDS), rng.choice(CUSTOMER_IDS)]
        )
        copy_ids = rng.sample(
            COPY_IDS[:12] if visit % 2 or visit > 90 else COPY_IDS, rng.randint(1, 4)
        )
        for copy_id in (
            [1, 1, *copy_ids] if customer_id == 17 and visit > 60 else [1, *copy_ids]
        ):
            duration = timedelta(
                minutes=rng.choice([0, 30, 31, 900, 9_000, 90_000]),
                microseconds=rng.choice([0, 0, 5]),
            )
            for action, event_time, probability in [
                (LOAN, loaned_at, 0.95),
                (RENEWAL, loaned_at + duration / 2, 0.1),
                (RETURN, loaned_at + duration, 0.9),
            ]:
                if rng.random() < probability:
                    events.append((event_time, action, customer_id, copy_id))
    return [
        (
            7 * position - 50,
            (
                rng.choice(["leihe", "Leihe ", "Ru\u0308ckgabe", None])
                if rng.random() < 0.02
                else action
            ),
            rng.choice(TIMES) if rng.random() < 0.04 else event_time,
            rng.choice([True, False, None]),
            customer_id,
            copy_id,
        )
        for position, (event_time, action, customer_id, copy_id) in enumerate(
            sorted(events, key=lambda event: event[0])
        )
    ]


def _generate_inventory(rng):
    rows = []
    for row_no, copy_id in enumerate(
        COPY_IDS[:58] + COPY_IDS[-2:] + rng.sample(COPY_IDS[20:], 10)
    ):
        book_id = (
            row_no // 2 if row_no < 60 else rng.choice([None, 28, (copy_id or 0) // 2])
        )
        genre = ["Roman", "Technik", "Ästhetik", None][(book_id or 0) % 4]
        rows.append(
            (
                2 * row_no,
                copy_id,
                book_id,
                rng.choice(['"Der Hafen"; Band 2', "a\\b", None]),
                rng.choice(
                    ["Ida Beispiel", "ida beispiel", "Max Muster", "Émile", None]
                ),
                rng.choice(["Nord", "Süd", None]),
                rng.choice(NUMBERS + MISSING_VALUES),
                "roman" if row_no in (41, 47) else genre,
                rng.choice([f"abC{copy_id}", None]),
                "xyZ2",
                rng.choice(["gut", None]),
            )
        )
    return rows


def _generate_customer(rng):
    return [
        rng.choice(MISSING_VALUES if rng.random() < 0.1 else CUSTOMER_CHOICES[name])
        for name in schemas.CUSTOMER_TEXT_COLUMNS
    ]


def _messages(rng, log):
    rows = []
    for seq in range(-20, 280):
        arrived_at = datetime(2024, 10, 20) + timedelta(hours=seq)
        *_, customer_id, copy_id = rng.choice(log[-120:])
        action = rng.choice([LOAN, RETURN, RETURN, "None"])
        flag = rng.choice(["True", "False", "None", "ja"])
        event_time = arrived_at - timedelta(hours=rng.choice([0, 0, 0, 24, 400]))
        book_fields = [
            'a,"b"\\\r\nc',
            "",
            "1987.0",
            rng.choice(["Roman", "nan"]),
            f"abC{copy_id}",
            "xyZ2",
        ]
        topic, fields = rng.choice(
            [
                (
                    "Transaktion",
                    [action, event_time, flag, customer_id, copy_id, *book_fields],
                )
            ]
            * 4
            + [
                (
                    "Bewertung",
                    [
                        "Bewertung",
                        customer_id,
                        rng.randrange(12),
                        rng.choice(NUMBERS),
                        "so; lala\n",
                    ],
                )
            ]
            + [
                (
                    "Neukunden",
                    [
                        "Neukunde",
                        rng.choice([customer_id, seq]),
                        1,
                        *_generate_customer(rng),
                    ],
                )
            ]
        )
        if rng.random() < 0.3:
            fields[rng.randrange(5)] = rng.choice(
                NUMBERS + MISSING_VALUES + INVALID_TIMES + ["a;b"]
            )
        value = "; ".join(map(str, fields))
        value = (
            rng.choice([None, "", value[:15], value + ";"])
            if rng.random() < 0.05
            else value
        )
        message = (
            "transaktion" if rng.random() < 0.02 else topic,
            rng.choice([str(copy_id), None]),
            value,
        )
        rows.append(
            (
                seq,
                arrived_at,
                *(rng.choice(rows)[2:] if rows and rng.random() < 0.1 else message),
            )
        )
    return rows


def _make_messages_with_semicolons(inventory):
    """Build loan messages whose title contains a semicolon. Only some copies have that title in the inventory."""
    loaned_at = datetime(2024, 11, 2)
    book_fields = ' "Der Hafen"; Band 2 ; nan; 1987.0; Roman; a;'
    return [
        (
            seq,
            loaned_at,
            "Transaktion",
            None,
            f"{LOAN}; {loaned_at}; True; {seq % 5 or '??'}; {copy_id}; {book_fields}",
        )
        for seq, (_, copy_id, *_) in enumerate(inventory[:20], 300)
    ]


def _generate_holds(rng, log, inventory):
    """Generate holds placed and cancelled just before, at and just after a loan's timestamp."""
    book_id_by_copy = {copy_id: book_id for _, copy_id, book_id, *_ in inventory}
    offsets = [
        timedelta(hours=-50),
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(microseconds=1),
    ]
    holds = []
    for hold_id, (_, _, event_time, _, customer_id, copy_id) in enumerate(
        rng.sample(log, 200)
    ):
        timestamps = [(event_time or TIMES[-2]) + offset for offset in offsets]
        placed_at = rng.choice([None, *timestamps * 3])
        cancelled_at = rng.choice([None, None, *timestamps])
        holds.append(
            (
                hold_id,
                customer_id,
                book_id_by_copy.get(copy_id, 99),
                placed_at,
                cancelled_at,
            )
        )
    return holds


def _generate_delivery(rng, inventory):
    def to_csv_lines(rows, delimiter, encoding):
        buffer = io.StringIO()
        single_line_rows = [
            [str(cell).replace("\n", "") for cell in row] for row in rows
        ]
        csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(
            single_line_rows
        )
        return buffer.getvalue().encode(encoding, "replace").splitlines()

    inventory_header = "ID_Bestand Nr Titel Autor Herkunft Jahr Art Kennung Zugriffsort Zustand".split()
    catalogue_header = (
        "ID_Bestand Titel Autoren Jahr Gattung Kennung Zugriffsort".split()
    )
    catalogue = [
        (copy_id, "„Hin“ – her", "Émile", 1987.0, "Roman", "abC1", "xyZ2")
        for copy_id in [1, 1, "2.0", 3, "??"]
    ]
    customers = [
        schemas.CUSTOMER_FILE.names,
        *[[customer_id, *_generate_customer(rng)] for customer_id in range(9)],
    ]
    review_header = "\ufeffID_Kunde;ID_Buch;Wertung;Rezension".encode()
    files = {
        "Bestand.csv": to_csv_lines(
            [inventory_header, *[row[1:] for row in inventory[30:]], inventory_header],
            ";",
            "latin-1",
        )
        + [b"", b"1;2", b" 900.0 ;x;a\\;b\x96;;-3.00;None;;;", b"900;1;;;;;;;;"],
        "Katalog.csv": to_csv_lines([catalogue_header, *catalogue], "\t", "cp1252")
        + [b"\t" * 6],
        "Kunde.csv": to_csv_lines(customers, ",", "latin-1"),
        "Rezensionen.csv": [
            review_header,
            '1;2;3;"schön; ""sehr"""'.encode(),
            b";;;",
            b"  ",
            b"1;2;3;x\r",
        ]
        + [review_header] * 30,
        "neu [1] ä.csv": [
            b'a,A,,"x,y",a.b',
            b"1,2.5,99999999999999999999,,1e3",
            b"-1,3,1,nan,007",
        ],
        "../leer.csv": [b"a\tb;c"],
        "Lieferschein.txt": [b"kein CSV"],
    }
    file_lines = [(name, line) for name, content in files.items() for line in content]
    return [
        (2 * line_id, name, line) for line_id, (name, line) in enumerate(file_lines)
    ]
