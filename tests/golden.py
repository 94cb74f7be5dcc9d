"""A small hand-made reconciliation case with known results.

All rows are invented for the tests. Each pair exercises one rule or trap:
leading zeros, first and last slash segments, LIKE wildcards, digit prefixes,
split vouchers, half-to-even ties, a one-day gap, unknown suppliers, long
numbers, numbers shared by two suppliers and a zero total.
"""

from __future__ import annotations

import csv
import io

LEDGER_CSV = """date,particulars,supplier,invoice_number,gstin,value,gross_total
2023-04-01 00:00:00,Purchase,Alpha,0042,G1,1000,1180.00
2023-04-02 00:00:00,Purchase,Alpha,X7/A,G1,500,590
2023-04-03 00:00:00,Purchase,Alpha,A/23/77,G1,200,236
2023-04-04 00:00:00,Purchase,Alpha,INV555X,G1,100,118
2023-04-05 00:00:00,Purchase,Alpha,88-A,G1,300,354
2023-04-06 00:00:00,Purchase,Alpha,W-5,G1,50,59
2023-04-07 00:00:00,Purchase,Alpha,61 / A,G1,170,200
2023-04-07 00:00:00,Purchase,Alpha,61 / B,G1,170,200
2023-04-08 00:00:00,Purchase,Beta,70,G2,85,100.50
2023-04-09 00:00:00,Purchase,Beta,71,G2,86,101.50
2023-04-10 00:00:00,Purchase,Beta,72,G2,250,295
2023-04-12 00:00:00,Purchase,Beta,L9,G2,400,472
2023-04-13 00:00:00,Purchase,Gamma,73,G3,600,708
2023-04-17 00:00:00,Purchase,Alpha,99,G1,10,12
2023-04-17 00:00:00,Purchase,Beta,99,G2,20,24
2023-04-18 00:00:00,Purchase,Delta,80,G4,0,0
"""

PORTAL_CSV = """gstin,number,date,value
G1,42,01-04-2023,1180.40
G1,42,01-04-2023,1180.40
G1,X7/B,02-04-2023,590
G1,B/24/77,03-04-2023,236
G1,555,04-04-2023,118
G1,INV88,05-04-2023,354
G1,W_5,06-04-2023,59
G1,61,07-04-2023,200
G2,70,08-04-2023,100.00
G2,71,09-04-2023,101.00
G2,72,11-04-2023,295
G2,ABC,12-04-2023,472
G9,74,14-04-2023,800
G2,LONGNUMBER000016,15-04-2023,40
G2,LONGNUMBER00015,16-04-2023,30
G1,99,17-04-2023,12
G2,99,17-04-2023,24
G4,80,18-04-2023,0
"""

# Expected all_invoices rows; '' is NULL. Last columns: flag, other table.
ALL_INVOICES_CSV = """supplier,gstin,gst_date,tally_date,gst_invoice_number,tally_invoice_number,tally_invoice_value,tally_gross_total,gst_invoice_value,number_mismatch,also_in
Alpha,G1,2023-04-01,2023-04-01,42,0042,1000,1180,1180,false,matched
Alpha,G1,2023-04-02,2023-04-02,X7/B,X7/A,500,590,590,false,matched
Alpha,G1,2023-04-03,2023-04-03,B/24/77,A/23/77,200,236,236,true,matched
Alpha,G1,2023-04-04,2023-04-04,555,INV555X,100,118,118,false,matched
Alpha,G1,2023-04-05,2023-04-05,INV88,88-A,300,354,354,false,matched
Alpha,G1,2023-04-06,2023-04-06,W_5,W-5,50,59,59,true,matched
Alpha,G1,2023-04-07,2023-04-07,61,61,170,200,200,false,matched
Alpha,G1,2023-04-07,2023-04-07,61,61,170,200,200,false,matched
Beta,G2,2023-04-08,2023-04-08,70,70,85,100,100,false,matched
Beta,G2,2023-04-09,,71,,,,101,true,not_matched
Beta,G2,,2023-04-09,,71,86,102,,true,not_matched
Beta,G2,,2023-04-10,,72,250,295,,true,not_matched
Beta,G2,2023-04-11,,72,,,,295,true,not_matched
Beta,G2,2023-04-12,,ABC,,,,472,true,not_matched
Beta,G2,,2023-04-12,,L9,400,472,,true,not_matched
Gamma,G3,,2023-04-13,,73,600,708,,true,not_matched
,G9,2023-04-14,,74,,,,800,true,not_matched
Beta,G2,2023-04-15,,LONGNUMBER000016,,,,40,true,neither
Beta,G2,2023-04-16,,LONGNUMBER00015,,,,30,true,not_matched
Alpha,G1,2023-04-17,2023-04-17,99,99,10,12,12,false,matched
Delta,G4,2023-04-18,2023-04-18,80,80,0,0,0,false,matched
"""

ALL_STATS_CSV = """supplier,gstin,all_tally_invoices_total,all_gst_invoices_total,tally_diff_gst_value,ptg_diff
Alpha,G1,2949,2949,0,0.0
Beta,G2,969,1038,-69,7.1
,G9,0,800,-800,100.0
Gamma,G3,708,0,708,100.0
Delta,G4,0,0,0,100.0
"""

NOT_MATCHED_STATS_CSV = """supplier,gstin,tally_invoice_not_matched_total,gst_invoice_not_matched_total,tally_diff_gst_value,ptg_diff
,G9,0,800,-800,100.0
Gamma,G3,708,0,708,100.0
Beta,G2,869,898,-29,3.3
"""


def rows(text: str) -> list[dict[str, str]]:
    return list(csv.DictReader(io.StringIO(text)))


def staged_ledger(spark):
    """The ledger case as staged rows of one workbook, rows 8 onward."""
    data = [("golden.xlsx", 8 + i, *r.values()) for i, r in enumerate(rows(LEDGER_CSV))]
    schema = (
        "workbook string, sheet_row int, date string, particulars string, supplier string, "
        "invoice_number string, gstin string, value string, gross_total string"
    )
    return spark.createDataFrame(data, schema)


def staged_portal(spark):
    data = [tuple(r.values()) for r in rows(PORTAL_CSV)]
    return spark.createDataFrame(data, "gstin string, number string, date string, value string")


def typed(row: dict[str, str], columns: list[str]) -> tuple:
    out = []
    for c in columns:
        v = row[c]
        if v == "":
            out.append(None)
        elif c in ("gst_date", "tally_date"):
            import datetime

            out.append(datetime.date.fromisoformat(v))
        elif c in ("number_mismatch",):
            out.append(v == "true")
        elif c.endswith(("_value", "_total", "ptg_diff")) or c.startswith(("all_", "tally_invoice_not", "gst_invoice_not")):
            out.append(float(v))
        else:
            out.append(v)
    return tuple(out)
