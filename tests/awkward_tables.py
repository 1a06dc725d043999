"""Edge-case input tables for a small synthetic town, skewed so that one account has a third of all rows.

All names, addresses, files and geocoder responses are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import timedelta

from tests.support import MONDAY

# The town's south-west corner, in state plane feet and in degrees. The town is 2000 feet on each side.
ORIGIN_FT = (2_694_000, 236_000)
ORIGIN = (-75.16187, 39.95199)

ODD_IDS = [None, "", " ", "11", "011 ", "0-11", "../x", "é/ü", "TMP7", "1234567890"]
ODD_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "12d",
    "1,250",
    "1_000",
    "$9",
    "0",
    "-0",
    "-70000",
    "1e15",
]
EDGE_NUMBERS = [
    "50000",
    "49999.99",
    " 140000\t",
    "1.5e6",
    "+5000",
    "2000000",
    "99999.",
    ".5",
    "0075000",
]
ODD_DATES = [
    None,
    "",
    "N/A",
    "2024",
    "06/15/2021",
    "2023-02-30",
    "2024-01-01 24:00:00",
    "2024-01-01Z",
    "1900-01-01",
]
EDGE_DATES = [
    "2024-12-31 23:30:00-05",
    "2025-01-01T00:15:00.25+00:30",
    " 2024-03-10 02:30:00\n",
    "2025-06-01T00:00:00Z",
]
STREETS = [
    "N ELM ST",
    "ELM AVE",
    "S ELMER ST",
    "O'NEIL-PEÑA RD",
    "ÉLAN WAY",
    "N ST",
    "50% OFF_ST",
    "Elm  st ",
]
ODD_SHAPES = [
    None,
    "",
    "POINT EMPTY",
    "SRID=2272;POINT(x y)",
    "POINT(2694100",
    "POINT(1e20 5)",
    "point(1 2)",
]
ODD_ATTRIBUTES = ["{}", None, '{"name": "x']
ODD_GEOJSON = [None, "", '{"type":"Polygon","coordinates":[]}']
ODD_OUTLINES = [
    None,
    "",
    "POLYGON EMPTY",
    "POLYGON ((0 0, 1 0, 1 1",
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",
    "POLYGON ((0 0, 1 0, 0 0))",
    "POLYGON ((0 0, 1 0, 1 86, 0 0))",
    "polygon ((0 0, 1 0, 1 1, 0 0))",
    "POINT (1 2)",
]


def square(column: float, row: float, side: float = 1) -> list[list[float]]:
    """Return a closed square ring on a grid where each lot spans 0.001 degrees."""
    corners = [(0, 0), (side, 0), (side, side), (0, side), (0, 0)]
    return [
        [
            round(ORIGIN[0] + (column + x) / 1000, 7),
            round(ORIGIN[1] + (row + y) / 1000, 7),
        ]
        for x, y in corners
    ]


def wkt(polygons: list) -> str:
    def format_coords(coords: list) -> str:
        is_vertex = isinstance(coords[0], int | float)
        return (
            f"{coords[0]} {coords[1]}"
            if is_vertex
            else f"({', '.join(map(format_coords, coords))})"
        )

    return (
        f"POLYGON {format_coords(polygons[0])}"
        if len(polygons) == 1
        else f"MULTIPOLYGON {format_coords(polygons)}"
    )


def geojson(polygons: list) -> dict:
    if len(polygons) == 1:
        return {"type": "Polygon", "coordinates": polygons[0]}
    return {"coordinates": polygons, "type": "MultiPolygon"}


def csv_text(records: list[dict], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(records[0]), lineterminator=line_terminator)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


class EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        roll = [self.roll_record() | {"objectid": str(i)} for i in range(5, 205)]
        parcels = [
            self.parcel() | {"objectid": str(i), "geog": self.geog()}
            for i in range(5, 105)
        ]
        searches = [self.search() | {"search_id": i} for i in range(120)]
        requests = [self.request() | {"request_id": i} for i in range(120)]
        return {
            "property_roll": self.with_copies(roll),
            "assessments": self.with_copies(
                [self.assessment() | {"received_at": self.moment()} for _ in range(500)]
            ),
            "parcels": self.with_copies(parcels),
            "value_estimates": self.with_copies([self.estimate() for _ in range(150)]),
            "raw_files": self.with_copies([self.raw_file() for _ in range(24)]),
            "address_searches": self.with_copies(searches),
            "map_requests": self.with_copies(requests),
            "census_zip": [
                {
                    "zip_code": 70201,
                    "median_hh_incomee": 51000.0,
                    "pct_college_educated": 20.0,
                },
                {"zip_code": 70202, "median_hh_incomee": 99000.0},
                {"zip_code": 217, "median_hh_incomee": 1.0, "pct_labor_forcee": 60.0},
            ],
            "boundaries": [self.boundary() for _ in range(30)],
            "saved_filters": [self.saved_filter() for _ in range(90)],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.sample(rows + rows[:10] + rows[:3], len(rows) + 13)

    def mostly(self, typical_value: object, edge_cases: list) -> object:
        return typical_value if self.random() < 0.75 else self.choice(edge_cases)

    def account(self) -> str | None:
        return (
            "000000011"
            if self.random() < 1 / 3
            else self.mostly(f"{self.randrange(70):09d}", ODD_IDS)
        )

    def amount(self) -> str | None:
        return self.mostly(
            str(self.randrange(1, 60) * 10_000), ODD_NUMBERS + EDGE_NUMBERS
        )

    def date(self) -> str | None:
        return self.mostly(
            f"{self.randrange(2020, 2026)}-0{self.randrange(1, 4)}-01",
            ODD_DATES + EDGE_DATES,
        )

    def moment(self) -> object:
        return MONDAY + timedelta(hours=self.choice([0, 0, 1, -1, 167, 168, -9000]))

    def zip_code(self) -> str | None:
        return self.mostly(
            self.choice(["70201", "70202"]), [None, "", "00217", "70201 ", "70299"]
        )

    def address(self) -> str:
        return f"{self.choice(['12', '12', '7A'])} {self.choice(STREETS)}"

    def position(self) -> dict:
        x = ORIGIN[0] + self.random() * 0.007
        y = ORIGIN[1] + self.random() * 0.006
        return {"x": x, "y": self.mostly(y, [None, 0.0])}

    def polygons(self, side: int = 1) -> list:
        column = self.randrange(12)
        row = self.randrange(12)
        shell = square(column, row, side)[:: self.choice([1, -1])]
        with_hole = [[shell, square(column + 0.2, row + 0.2, 0.6)]]
        multipart = [[shell], [square(column + 0.5, row + 0.5)]]
        return self.mostly([[shell]], [with_hole, multipart])

    def geog(self) -> str | None:
        text = wkt(self.polygons())
        return self.mostly(
            text,
            [
                *ODD_OUTLINES,
                text.replace(", ", ",").replace(" (", "("),
                text.replace(" ", " \t"),
            ],
        )

    def roll_record(self) -> dict:
        address = self.address()
        x, y = (origin + self.randrange(8) * 250.25 + 30 for origin in ORIGIN_FT)
        return {
            "parcel_number": self.account(),
            "cross_reference": self.choice([self.account(), "", ""]),
            "location": self.mostly(address, [None, "", address.lower()]),
            "house_number": self.mostly(address.split()[0], [None, ""]),
            "zip_code": self.zip_code(),
            "shape": self.mostly(
                f"SRID=2272;POINT({x} {y})", [*ODD_SHAPES, f" POINT ( {x}  {y} ) "]
            ),
            "owner_1": self.choice(["A", "a ", 'B "C", D', "E\nF\\", "", None]),
            "market_value": self.amount(),
            "sale_price": self.amount(),
            "sale_date": self.mostly(self.date(), ["2009-12-31", "2010-01-01"]),
            "category_code": self.mostly(
                self.choice("112"), ["3", "3", "4", "01", "1 ", "", None]
            ),
            "total_livable_area": self.mostly(
                str(self.randrange(600, 3000)), ["100", "100.5", "1e5", "", None, "n/a"]
            ),
            "building_code_description": self.choice(
                ["ROW B/GAR", " FLAT (HIGH)", "(X)", " ", "", None]
            ),
            "year_built": self.mostly(
                str(self.randrange(1900, 2020)), ["0", "", None, "19Y"]
            ),
            "number_of_bathrooms": self.choice(["1", "2", "2 ", "", None]),
            "number_of_bedrooms": "3",
            "interior_condition": self.choice("2347"),
            "quality_grade": self.mostly(
                self.choice("BC"), ["c", "3", "A+", "D", None]
            ),
            "garage_spaces": self.choice("01"),
            "central_air": self.choice(["Y", "N", ""]),
        }

    def assessment(self, id_column: str = "property_id") -> dict:
        dates = {"market_value_date": self.date(), "assessment_date": self.date()}
        return {id_column: self.account(), "market_value": self.amount(), **dates}

    def parcel(self) -> dict:
        parcel_id = self.mostly(str(self.randrange(60)), [None, ""])
        return {
            "parcel_id": parcel_id,
            "brt_id": self.account(),
            "address": self.address(),
            "gross_area": 9e4,
        }

    def estimate(self) -> dict:
        edge_cases = [
            None,
            0.0,
            0.9,
            -1.0,
            -1e6,
            -1_000_001.0,
            1.5e6,
            49999.9,
            50000.0,
            float("nan"),
            float("inf"),
            1e15,
        ]
        return {
            "property_id": self.account(),
            "predicted_value": self.mostly(
                self.randrange(1, 70) * 10_000.0, edge_cases
            ),
        }

    def raw_file(self) -> dict:
        dataset = self.choice(["properties", "assessments", "parcels"])
        if dataset == "parcels":
            body = json.dumps({"features": [self.feature() for _ in range(8)]})
            body = self.mostly(
                body,
                [
                    body[:-30],
                    body + "x",
                    '{"features": []}',
                    '{"features": 3}',
                    f"[{body}]",
                ],
            )
        else:
            make_record = (
                self.roll_record
                if dataset == "properties"
                else lambda: self.assessment("PARCEL_NUMBER")
            )
            records = [
                {"Market_Value": "1", "note": "x"} | make_record() for _ in range(12)
            ]
            body = csv_text(records, self.choice(["\n", "\r\n"]))
            body += self.choice(["", "\n\n", "too,few\n", ',,,,,"never closed\n1,2'])
        return {
            "dataset": self.mostly(dataset, [dataset, "permits"]),
            "body": self.mostly(body, [body, "", None]),
            "landed_at": self.moment(),
        }

    def feature(self) -> dict:
        attributes = self.parcel() | {
            "OBJECTID": self.randrange(999),
            "Address": self.choice(["LATER", None]),
        }
        geometry = self.mostly(
            geojson(self.polygons()), [None, {"type": "Polygon", "coordinates": []}]
        )
        return {"type": "Feature", "properties": attributes, "geometry": geometry}

    def search(self) -> dict:
        address = self.address()
        app = self.choice(["owner", "reviewer"])
        queries = [
            None,
            "",
            " ",
            "12",
            "Elm",
            "12 N Elm",
            "12 n e st",
            address.lower(),
            address[:-1],
            address + "XY",
        ]
        matches = [self.geocoded(app) for _ in range(self.choice([0, 1, 4, 11]))]
        response = json.dumps(
            {"result": {"addressMatches": matches}}
            if app == "owner"
            else {"candidates": matches}
        )
        return {
            "app": app,
            "address_text": self.choice(
                [*queries, f"\t{address.replace(' ', '  ')}", address.replace("E", "É")]
            ),
            "zip_code": self.zip_code(),
            "response": self.mostly(
                response,
                [None, "<p>busy</p>", response[:-2], '{"error": 503}', response + "]"],
            ),
        }

    def geocoded(self, app: str) -> dict | None:
        address = self.mostly(f"{self.address()} , TOWN", [None, "", ", TOWN"])
        position = self.mostly(self.position(), [None, {}])
        if app == "owner":
            match = {
                "matchedAddress": address,
                "coordinates": position,
                "addressComponents": {"zip": self.zip_code()},
            }
        else:
            attributes = self.choice(
                [
                    {"StAddr": self.address(), "Postal": self.zip_code()},
                    {"StAddr": ""},
                    None,
                ]
            )
            score = self.mostly(50, [49.9, None])
            match = {
                "address": address,
                "location": position,
                "attributes": attributes,
                "score": score,
            }
        return self.mostly(match, [match, None])

    def request(self) -> dict:
        position = self.position()
        kind = self.choice(["tap", "detail"])
        return {
            "kind": kind,
            "parcel_number": self.account(),
            "lng": position["x"],
            "lat": position["y"],
        }

    def boundary(self) -> dict:
        names = [
            " 10 ",
            9,
            "9.5 Acres",
            "alder",
            "Alder",
            "Élan",
            "Unknown",
            "",
            None,
            True,
            ["x"],
            {"a": 1},
            "{x",
        ]
        keys = self.sample(
            ["MAPNAME", "name", "Name", "NAME10", "code", "CODE", "other"],
            self.randrange(4),
        )
        return {
            "kind": self.choice(["neighborhood", "census", "zipcode"]),
            "attributes": self.mostly(
                json.dumps({key: self.choice(names) for key in keys}), ODD_ATTRIBUTES
            ),
            "geojson": self.mostly(json.dumps(geojson(self.polygons(-5))), ODD_GEOJSON),
        }

    def saved_filter(self) -> dict:
        return {
            "address_text": self.choice(
                [None, None, "", "%", "_", "elm", " N ", "ÉLAN", "peña rd", "nowhere"]
            ),
            "boundary_id": self.choice([None, self.randrange(1, 33)]),
            "min_value": self.choice([None, None, 0.0, 50_000.0, 400_000.0]),
            "max_value": self.choice([None, None, 50_000.0, 300_000.0]),
        }
