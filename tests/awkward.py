"""Small synthetic raw tables covering edge cases: ties, duplicates, nulls, extreme values and malformed text.

Each table is skewed, with one hot key accounting for about a third of the rows.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from farmcredit.domain import APPLICATION_FEATURES, REPORTED_MEASURES
from tests.builders import (
    FORM,
    make_application,
    make_decision,
    make_loan,
    make_reading,
    make_report,
    request,
    make_tree,
)

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
HOT_PERSON_ID = 7

VALID_VALUES = {
    "education": ["Graduate", "Not Graduate"],
    "self_employed": ["Salaried", "Self Employed"],
    "no_of_dependents": [0, 3, 10],
    "income_annum": [
        100_000,
        800_000,
        1_999_999,
        2_000_000,
        4_000_000,
        20_000_000,
        100_000_000,
    ],
    "loan_amount": [
        100_000,
        100_001,
        200_000,
        6_000_000,
        10_700_000,
        33_333_333,
        100_000_000,
    ],
    "loan_term": [6, 84, 360],
    "cibil_score": [300, 555, 649, 650, 750, 751, 890, 899, 900],
    "residential_assets_value": [0, 1_234_567, 100_000_000],
    "commercial_assets_value": [0, 500_000, 100_000_000],
    "luxury_assets_value": [0, 999, 50_000_000],
    "bank_asset_value": [0, 1_000, 50_000_000],
}
INVALID_VALUES = {
    "education": ["graduate", " Graduate", "Not\xa0Graduate", ""],
    "self_employed": ["Self-Employed", "Salaried ", "Ｓalaried"],
    "no_of_dependents": [-1, 11],
    "income_annum": [0, -5, 1, 3, 99_999, LARGEST],
    "loan_amount": [0, -100, 100_000_001, LARGEST, SMALLEST],
    "loan_term": [0, 13],
    "cibil_score": [-1, 299, 901],
    "residential_assets_value": [-1, LARGEST],
    "commercial_assets_value": [100_000_001, LARGEST],
    "luxury_assets_value": [50_000_001, SMALLEST],
    "bank_asset_value": [-1, 50_000_001],
}
INVALID_MEASURES = [
    None,
    "",
    " \t",
    "N/A",
    "NaN",
    "-999",
    "1,250",
    "4 ha",
    "१२",
    "1e3",
    "5.",
    ".5",
    "7\n",
    "8\xa0",
    "1" * 10,
]

_BODY = json.dumps(FORM)[1:-1]
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    "{} {}",
    "{},{}",
    "{} trailing",
    "{}]",
    "{}]}",
    '{}],"more":[1',
    "{'education': 'Graduate'}",
    '{education: "Graduate"}',
    '{"cibil_score": 700,}',
    '{"cibil_score": NaN}',
    '{"cibil_score": 0700}',
    '{"cibil_score": +700}',
    '{"cibil_score": 700 /* note */}',
    '{"other": "line\nbreak"}',
    '{"other": "bad \\x escape"}',
    '{"other": [1, }',
    '{"education": "Grad',
    "\ufeff{}",
]
EDGE_CASE_PAYLOADS = [
    "{}",
    f" \n{{{_BODY}}}\r\n\t",
    f'{{{_BODY}, "cibil_score": 800}}',
    f'{{{_BODY}, "cibil_score": null}}',
    f'{{{_BODY}, "CIBIL_SCORE": 300, "nested": {{"loan_term": 7, "loan_term": 8}}}}',
    '{"cibil_score": 700.0, "loan_term": 1e1, "income_annum": "1,000", "loan_amount": " -007 "}',
    '{"cibil_score": 2147483648, "loan_term": "-2147483648", "income_annum": 9223372036854775808}',
    '{"cibil_score": "\\t700", "loan_term": "+12", "income_annum": true, "loan_amount": [5], "bank_asset_value": -0}',
    '{"education": 5, "self_employed": "5"}',
    '{"education": true, "self_employed": "true"}',
    '{"education": {"a": 1, "a": 2}, "self_employed": "{}", "loan_term": 12}',
    '{"\\u0065ducation": " Gr\\u00e4duate\\n", "self_employed": "", "loan_term": "12\\n"}',
]

HEADER = "Farmer ID,District ID,Farm Size (ha),Fertilizer (kg),Crop Yield (kg/ha)"
CSV_FILES = {
    "plain.csv": f"{HEADER}\n1,1,2,100,2000\n1,1,2,100,2000\n2, 2 ,,N/A,1500\nx,1,1,1,1\n,1,1,1,1\n",
    "copy of plain + 100%.csv": f"{HEADER}\n1,1,2,100,2000\n1,1,2,100,2000\n",
    "windows.csv": f"\ufeff\r\n\r\n{HEADER}\r\n3,3,4.5,0,900\r\n\r\n{HEADER}\r\n4,9,1,50,3100",
    "cut_in_line_end.csv": f"{HEADER}\r\n5,1,1,1,1000\r\n6,1,1,1,1200\r",
    "marked_and_cut.csv": f"\ufeff{HEADER}\r\n5,1,1\r,1,1000\r\r\n6,1,1,1,1300\r",
    "quotes.csv": (
        '"Remarks, if any",Crop Name,"Farmer ""ID""",crop.yield.kg.ha\n'
        '"dry, ""very"" dry",Rice,7,800\n"",,"8","""9"""\n'
        '"cut off,Rice,9,700\nshort,1\nlong,1,2,3,4\n"two\nlines",a,1,2\n'
    ),
    "collision.csv": "Farmer ID,Farm Size (ha),farm_size_ha\n1,2,3\n",
    "blank_names.csv": "Farmer ID,,%\n1,2,3\n",
    "one_blank_name.csv": "FARMER  ID,,Variété\n11,2,3\n ,,\n",
    "one_column.csv": "Farmer ID\n12\n \n1234567890123456789\n",
    "header_only.csv": HEADER,
    "empty.csv": "",
    "mark_only.csv": "\ufeff",
    "blank_lines.csv": "\n\r\n\n",
    "_hidden.csv": "",
    "../outside:[1].gz": f"{HEADER}\n13,2,3,200,2600\n",
    "large.csv": HEADER
    + "".join(f"\n{HOT_PERSON_ID},{i % 3},2,100,{2000 + i % 2 * i}" for i in range(30)),
}


def _random_person_id(rng):
    return rng.choices([HOT_PERSON_ID, None, rng.randint(-10, 110)], [6, 1, 11])[0]


def _random_timestamp(rng):
    """Return a random timestamp, biased towards ties, cutoff dates and the daylight saving gap."""
    edge_cases = [
        datetime(2025, 1, 1),
        datetime(2025, 7, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 9, 12),
    ]
    timestamp = datetime(2022, 12, 31, 23) + timedelta(
        hours=rng.randrange(3 * 365 * 24)
    )
    return rng.choice(edge_cases) if rng.random() < 0.3 else timestamp


def _random_delay(rng):
    day = timedelta(hours=24)
    return rng.choice([timedelta(0), day, day + timedelta(microseconds=1), 400 * day])


def _form(rng):
    form = {name: rng.choice(values) for name, values in VALID_VALUES.items()}
    for name in rng.sample(APPLICATION_FEATURES, rng.choices([0, 1, 9], [6, 2, 1])[0]):
        form[name] = rng.choice([None, *INVALID_VALUES[name]])
    return form | ({"cibil_score": None} if rng.random() < 0.1 else {})


def _random_measure(rng, max_value):
    if rng.random() < 0.2:
        return rng.choice(INVALID_MEASURES)
    return rng.choice(["{:.0f}", " {:.1f}\t", "00{:.3f}"]).format(
        rng.uniform(0, max_value)
    )


def _report(rng, report_id):
    reported_at = _random_timestamp(rng)
    overrides = {"district_id": 1}
    if rng.random() > 0.35:
        overrides = {
            name: _random_measure(rng, max_value)
            for name, max_value in zip(REPORTED_MEASURES, (20, 900, 5000))
        }
        overrides["district_id"] = rng.choice([None, 1, 2, 3, 4, 5, -6, 99])
        overrides["crop"] = rng.choice(
            [None, "", "\t", " Rice", "RICE\t", "rice\xa0", "MAÏS", "maïs"]
        )
    return make_report(
        report_id,
        _random_person_id(rng),
        reported_at=reported_at,
        received_at=reported_at + _random_delay(rng),
        **overrides,
    )


def _random_reading(rng, reading_id):
    return make_reading(
        reading_id,
        rng.choice([1, 1, 2, 3, 4, 5]),
        district_id=rng.choice([None, 1, 1, 2, 3]),
        observed_on=date(
            rng.choice([2024, 2025]), rng.choice([1, 2, 6, 12]), rng.choice([1, 28])
        ),
        received_at=_random_timestamp(rng),
        rainfall_mm=rng.choice(
            [None, math.nan, math.inf, -999.0, 0.0, 12.5, 80.25, 301.0]
        ),
        soil_quality=rng.choice([None, math.nan, 0.99, 1.0, 6.5, 10.0, 10.01]),
    )


def _random_loan(rng, loan_id):
    borrower_id = _random_person_id(rng)
    return make_loan(
        loan_id,
        borrower_id and borrower_id - borrower_id % 2 + 1,
        rng.choice([None, None, 0, 0, 0, 1, 1, 2]),
        issued_on=(
            None
            if rng.random() < 0.1
            else (_random_timestamp(rng) + _random_delay(rng)).date()
        ),
        principal=rng.choice([None, -5, 0, 1, 250_000, 10**15]),
    )


def _random_log_entry(rng, run_id, logged_at):
    def random_pairs(names, values):
        return rng.choice(
            [
                None,
                [],
                *(
                    [
                        {"name": rng.choice(names), "val": rng.choice(values)}
                        for _ in range(6)
                    ],
                )
                * 6,
            ]
        )

    return {
        "run_id": run_id,
        "experiment_id": rng.choice([1, 1, 1, 2, 3, 4, 5, run_id]),
        "logged_at": logged_at,
        "run_state": rng.choice(
            ["RUNNING", "FAILED", "finished", "FINISHED", "FINISHED", "FINISHED"]
        ),
        "model_family": rng.choice([None, "random_forest", "boosted_trees"]),
        "params": random_pairs(
            [None, "max_depth", "Max_Depth", "num_trees"], [None, "", "8", " deep "]
        ),
        "metrics": random_pairs(
            [None, "r2", "r2", "accuracy", "f1"],
            [None, math.nan, -math.inf, -0.5, -0.0, 0.0, 0.25],
        ),
        "model_path": rng.choice([None, f"models/{run_id}"]),
    }


def _random_tree(rng, thresholds, depth):
    if depth == 0 or rng.random() < 0.1:
        return rng.choice(
            [
                (0, 3),
                (0, 3),
                (0, 3),
                (4, 0),
                (1, 1),
                (rng.randint(0, 9), rng.randint(1, 9)),
            ]
        )
    feature = rng.choice(list(thresholds))
    return (
        feature,
        rng.choice(thresholds[feature]),
        *(_random_tree(rng, thresholds, depth - 1) for _ in range(2)),
    )


def make_edge_case_forests(rng):
    """Build forests with thresholds equal to values in the data, unreachable branches and a leaf-only model."""
    form_thresholds = {
        name: [0, 0.5] if isinstance(values[0], str) else values
        for name, values in VALID_VALUES.items()
    }
    del form_thresholds["luxury_assets_value"]
    farm_thresholds = {
        "farm_size_ha": [2, 9.5],
        "fertilizer_kg": [100, 450],
        "crop_yield_kg_ha": [1000, 1500, 2000, 3300],
        "rainfall_mm": [400, 800],
        "synthetic_agri_cibil": [300, 649.5, 735, 800],
    }
    base_tree = (
        "cibil_score",
        649,
        ("loan_amount", 150_000, (0, 5), (5, 0)),
        ("loan_amount", 3e7, (0, 7), (6, 1)),
    )
    tree_specs = {
        "approval": [
            base_tree,
            base_tree,
            *(_random_tree(rng, form_thresholds, 6) for _ in range(3)),
        ],
        "approval_candidate": [(1, 1), ("loan_term", 84, (1, 2), (3, 6))],
        "default_risk": [
            (3, 1),
            *(_random_tree(rng, farm_thresholds, 5) for _ in range(4)),
        ],
    }
    return [
        node
        for name, specs in tree_specs.items()
        for i, spec in enumerate(specs)
        for node in make_tree(name, 3 * i, spec)
    ]


def tables(seed=1):
    """Generate the rows of every raw table, keyed by table name."""
    rng = random.Random(seed)

    def add_duplicates(rows):
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    applications = []
    for application_id in range(-20, 280):
        submitted_at = _random_timestamp(rng)
        timestamps = {
            "submitted_at": submitted_at,
            "received_at": submitted_at + _random_delay(rng),
        }
        applications.append(
            make_application(
                application_id,
                applicant_id=_random_person_id(rng),
                **timestamps,
                **_form(rng),
            )
        )
    payloads = [
        *MALFORMED_PAYLOADS,
        *EDGE_CASE_PAYLOADS,
        *(json.dumps(_form(rng)) for _ in range(40)),
    ]
    decisions = [
        make_decision(
            decision_id,
            rng.choice([None, 2, *[0, 1] * 5]),
            applicant_id=_random_person_id(rng),
            **_form(rng),
        )
        for decision_id in range(-9, 150)
    ]
    districts = [
        (1, "North", "800", "6"),
        (2, "North", " 400.5\t", "N/A"),
        (3, None, None, "2"),
        (-6, "", "1200", "9.5"),
        (8, "Bare", "1", "1"),
    ]
    actions = [
        (9, "fertilizer_kg", 150.0, 3, "Spread more fertilizer"),
        (4, "fertilizer_kg", 150.0, 1, "Spread manure"),
        (-2, "soil_quality", 0.3, 2, "Add 'green' {compost}"),
        (5, "farm_size_ha", 0.0, 5, "Wait"),
        (6, "rainfall_mm", -100.0, 1, "Drain the fields"),
        (7, "crop_yield_kg_ha", 1e-7, 2, "Glean"),
    ]
    return {
        "loan_applications": add_duplicates(applications),
        "application_requests": add_duplicates(
            [
                request(
                    i,
                    payload,
                    applicant_id=_random_person_id(rng),
                    received_at=_random_timestamp(rng),
                )
                for i, payload in enumerate(payloads)
            ]
        ),
        "past_decisions": add_duplicates(decisions),
        "farm_reports": add_duplicates(
            [_report(rng, report_id) for report_id in range(-5, 400)]
        ),
        "crop_yield_files": [
            {"file_name": name, "landed_at": _random_timestamp(rng), "csv_text": text}
            for name, text in CSV_FILES.items()
        ],
        "district_conditions": [
            dict(
                zip(
                    ("district_id", "district_name", "rainfall_mm", "soil_quality"), row
                )
            )
            for row in districts
        ],
        "station_readings": add_duplicates(
            [_random_reading(rng, reading_id) for reading_id in range(120)]
        ),
        "loan_history": add_duplicates(
            [_random_loan(rng, loan_id) for loan_id in range(-5, 400)]
        ),
        "forest_nodes": make_edge_case_forests(rng),
        "experiment_runs": add_duplicates(
            [
                _random_log_entry(rng, run_id, logged_at)
                for run_id in range(60)
                for logged_at in sorted(
                    {_random_timestamp(rng), _random_timestamp(rng)}
                )
            ]
        ),
        "farm_actions": [
            dict(
                zip(("action_id", "measure_name", "amount", "max_uses", "wording"), row)
            )
            for row in actions
        ],
    }
