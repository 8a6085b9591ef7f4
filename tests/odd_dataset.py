"""Generate a small dataset dominated by edge cases. All names and records are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tests.support import HEADER, make_csv_line, make_message, record, write_dataset
from wardlens.schema import ADMISSION_KEY, RECORD_COLUMNS, REVISABLE_COLUMNS

_LONG_NOTE = 'moved, "urgent" café; ' * 300
_BAD_DATES = [
    *(
        None,
        "",
        "unknown",
        "2022-01-05",
        "01/05/22",
        "01/05/20221",
        "02/30/2022",
        "25/01/2022",
    ),
    *("01/01/0000", "00/10/2022", "02/29/2023", "x1/5/2022"),
]
_VALUE_POOLS = {
    "name": [
        *(
            "ann_lee",
            "ANN__LEE",
            " Ann Lee ",
            "mARY-jANE o'nEIL",
            "Unknown Patient",
            "_",
            "",
        ),
        *("éva łuk", "e\u0301va\u00a0łuk", f"Bo Ray - {_LONG_NOTE}", None),
    ],
    "age": [-1, 0, 9, 10, 40, 41, 67, 135, None],
    "gender": ["Female", "Male", "F", " ", None],
    "blood_type": ["O+", "O+", "A +", None],
    "medical_condition": [
        "Cancer",
        "Cancer",
        "Diabetes",
        "cancer",
        "Cancer ",
        "Zóster",
        "",
        None,
    ],
    "doctor": ["Duty Doctor", "Cy Oak", None],
    "hospital": [
        *["Ambrumhollow General Hospital"] * 4,
        *(
            "Arvarwick Clinic",
            'St. "Old", Mill',
            "Hôpital",
            "\U0001f3e5",
            "\uff21",
            "",
            None,
        ),
    ],
    "insurance_provider": ["Mutual", "Mutual", "Évr, Ltd.", None],
    "billing_amount": [
        *(1.005, 0.285, 10.01, 10.02, -0.004, -12.345, 0.0, 1500.0, 98765.4321),
        *(float("nan"), float("inf"), float("-inf"), None),
    ],
    "room_number": [-1, 12, 9999, 2**31 - 1, None],
    "admission_type": ["Urgent", "Elective", None],
    "test_results": ["Normal", "Normal", "Abnormal", "normal", None],
    "readmission": ["Yes", "Yes", "No", "No", "yes", "Y", None],
    "survived": ["Yes", "Yes", "Yes", "No", "No ", None],
    "treatment": ["Surgery", "Surgery", "Therapy", "surgery", _LONG_NOTE, None],
}


def write(output_dir) -> str:
    rng = random.Random(7)
    admissions = _generate_export(rng, 500) + _build_edge_case_groups()
    extract = [
        _mutate_record(rng, row) for row in rng.sample(admissions, 200)
    ] + _generate_export(rng, 150)
    return write_dataset(
        output_dir,
        admissions=admissions,
        admissions_extract=extract + _build_edge_case_groups(),
        admission_feed=_generate_feed(rng, admissions),
        export_lines=_generate_export_lines(rng),
        saved_filters=_build_saved_filters(),
    )


def _random_date_string(rng, day):
    variants = [
        f"{day:%m/%d/%Y}",
        f"{day.month}/{day.day}/{day.year}",
        f" \t{day:%m/%d/%Y} 10:30",
    ]
    return rng.choice(_BAD_DATES) if rng.random() < 0.1 else rng.choice(variants)


def _random_record(rng):
    row = {column: rng.choice(pool) for column, pool in _VALUE_POOLS.items()}
    if rng.random() < 0.5:
        row["billing_amount"] = rng.lognormvariate(6, 1)
    admitted = rng.choice([date(2021, 12, 1), date(2023, 12, 1), date(2024, 11, 20)])
    admitted += timedelta(rng.randrange(70))
    discharged = admitted + timedelta(
        rng.choice([-2, 0, 0, 1, 1, 2, 3, 5, 8, 30, 31, 120])
    )
    dates = {"date_of_admission": admitted, "discharge_date": discharged}
    return record(
        **row,
        **{column: _random_date_string(rng, day) for column, day in dates.items()},
    )


def _mutate_record(rng, row, candidate_columns=REVISABLE_COLUMNS):
    column = rng.choice(candidate_columns)
    return row | {column: _random_record(rng)[column]}


def _generate_export(rng, size):
    rows = [_random_record(rng) for _ in range(size)]
    rows += [_mutate_record(rng, row) for row in rng.sample(rows, size // 5)]
    rows += [
        _mutate_record(rng, row, ADMISSION_KEY) for row in rng.sample(rows, size // 5)
    ]
    rows += [
        _mutate_record(rng, _mutate_record(rng, rows[1])) for _ in range(size // 5)
    ]
    return (
        rows
        + rng.sample(rows, size // 10)
        + [rows[0]] * size
        + [dict.fromkeys(rows[0])] * 2
    )


def _build_edge_case_groups():
    def make_stays(condition, *discharge_dates, admitted="01/05/2022"):
        dates = [
            {"date_of_admission": admitted, "discharge_date": discharged}
            for discharged in discharge_dates
        ]
        common_fields = {"medical_condition": condition, "hospital": condition}
        return [
            record(room_number=i, **common_fields, **pair)
            for i, pair in enumerate(dates)
        ]

    return [
        *make_stays("Constant", "01/08/2022", "01/08/2022"),
        *make_stays("Open", None, None),
        *make_stays("Single", "01/06/2022"),
        *make_stays("Lopsided", "01/05/2022", "01/05/2022", "01/05/2022", "04/15/2022"),
        *make_stays("Ancient", "01/03/0001", admitted="01/01/0001"),
        *make_stays("Calendar Reform", "10/15/1582", admitted="10/10/1582"),
        *make_stays("Distant", "12/31/9999", admitted="12/30/9999"),
        *(
            record(insurance_provider="Tie", billing_amount=amount)
            for amount in (10.01, 10.02)
        ),
        record(insurance_provider="Credits", billing_amount=-5.0),
        record(doctor="Swap", hospital=None),
        record(doctor=None, hospital="Swap"),
    ]


def _generate_feed(rng, admissions):
    rows = [
        _mutate_record(rng, row) for row in rng.sample(admissions, 100)
    ] + _generate_export(rng, 120)
    rows += [record(age=rng.choice([40, 41, None])) for _ in range(90)]
    delays = [timedelta(0), timedelta(hours=24), timedelta(hours=24, microseconds=1)]
    delays += [timedelta(days=45), timedelta(hours=-1)]
    messages = []
    for message_id, row in zip(rng.sample(range(-50, 10**12), len(rows)), rows):
        message = make_message(message_id, hour=24 * rng.randrange(40), **row)
        messages.append(
            message | {"received_at": message["sent_at"] + rng.choice(delays)}
        )
    messages.append(make_message(-99) | {"sent_at": datetime(1969, 12, 31, 23, 59, 59)})
    messages += rng.sample(messages, 60) + [messages[3]] * 200
    rng.shuffle(messages)
    return messages


def _generate_export_lines(rng):
    def to_csv_lines(rows, quoting=csv.QUOTE_MINIMAL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)
        return buffer.getvalue().split("\n")[:-1]

    def generate_rows(size, column_indices=range(len(RECORD_COLUMNS))):
        rows = [HEADER.split(",")] + [
            list(_random_record(rng).values()) for _ in range(size)
        ]
        return [[row[i] for i in column_indices] for row in rows]

    standard_lines = to_csv_lines(generate_rows(60))
    ages = [
        "+7",
        " 8 ",
        "007",
        "4.0",
        "1e2",
        "2147483648",
        "61 yrs",
        " ",
        "-",
        "٣",
        '""',
    ]
    amounts = [
        "1.",
        ".5",
        "-1E-2",
        " 2 ",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        '"1,200"',
    ]
    # Deliberately malformed: missing or extra fields, blanks, a repeated header, invalid numbers.
    malformed_lines = [
        "Ann,40",
        make_csv_line() + ",surplus",
        "",
        "   ",
        ",",
        "\t",
        HEADER,
    ]
    malformed_lines += [make_csv_line(age=text) for text in ages]
    malformed_lines += [make_csv_line(billing_amount=text) for text in amounts]
    files = [
        standard_lines + standard_lines[1:5],
        ["", "  ", HEADER, *malformed_lines],
        to_csv_lines(generate_rows(30, range(16)), csv.QUOTE_ALL),
        to_csv_lines(generate_rows(30, rng.sample(range(17), 17))),
        to_csv_lines(generate_rows(10, range(3, 14))),
        [HEADER],
        ["", " "],
        standard_lines,
        [f"{HEADER},AGE,Ward Code,ward_code", f"{make_csv_line()},x,1,2"],
        [
            "payer's  2nd ref_no,,ÉTAT civil,Ratio,Huge",
            "9999999999,1,,NaN,1",
            f"1,,,2,{'9' * 20}",
        ],
    ]
    return [
        {"file_id": 10**10 + 7 * i, "line_no": line_no, "line_text": text}
        for i, file in enumerate(files)
        for line_no, text in reversed(list(enumerate(file, start=1)))
    ]


def _build_saved_filters():
    filter_specs = [
        ("facility", {}),
        ("facility", {"hospitals": []}),
        ("facility", {"hospitals": [None], "conditions": []}),
        ("facility", {"treatments": [None, None, "Surgery", "Surgery"]}),
        (
            "facility",
            {"hospitals": ["Hôpital", "Hôpital", None, None, "", "Open", "Nowhere"]},
        ),
        ("facility", {"hospitals": ["Arvarwick Clinic"], "treatments": []}),
        ("outcome", {"hospitals": []}),
        ("outcome", {"conditions": ["Constant"]}),
        ("outcome", {"conditions": ["Open"]}),
        ("outcome", {"conditions": ["Single"]}),
        ("outcome", {"conditions": [None]}),
        (
            "outcome",
            {
                "conditions": ["Cancer", None],
                "readmissions": [None],
                "survivals": ["Yes"],
            },
        ),
        ("outcome", {"readmissions": ["yes", "Y"], "survivals": []}),
        ("retired", {}),
    ]
    return [
        {"filter_id": i, "dashboard": dashboard, **selections}
        for i, (dashboard, selections) in enumerate(filter_specs)
    ]
