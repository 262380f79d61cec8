"""Reading a real source tree: listing, metadata, run CSVs and workbooks.

All files here are made up for the test.
"""

from __future__ import annotations

import os
import zipfile
from cellcycles.sources.manifest import cell_file_index, profile_file_index


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def _xlsx(path, rows, shared_first_row=True):
    """A minimal workbook: first row as shared strings, other cells numbers or inline strings."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    strings = [str(v) for v in rows[0]] if shared_first_row else []
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if r == 1 and shared_first_row:
                cells.append(f'<c r="{ref}" t="s"><v>{strings.index(str(v))}</v></c>')
            elif isinstance(v, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')


HEADER = ["Date_Time", "Test_Time(s)", "Step_Time(s)", "Step_Index", "Voltage(V)", "Current(A)", "Surface_Temp(degC)", "Manufacturer"]


def build_tree(root):
    _write(f"{root}/profiles/metadata.csv",
           "type,start_time,ambient_temperature,battery_id,test_id,filename,Capacity,Re,Rct\n"
           "discharge,,4,B0001,1,00001.csv,1.85,,\nimpedance,,24,B0001,2,00002.csv,,(0.05+0.01j),(0.07-0.02j)\n"
           "charge,,4,B0001,3,00003.csv,,,\ncharge,,24,B0001,4,00004.csv,,,\ndischarge,,44,B0001,5,00005.csv,1.8,,\n")
    _write(f"{root}/profiles/data/00001.csv",
           "Voltage_measured,Current_measured,Temperature_measured,Current_load,Voltage_load,Time\n"
           "4.2,-2.0,24.0,2.0,3.9,0.0\n4.1,-2.0,25.0,2.0,3.8,10.0\n")
    _write(f"{root}/profiles/data/00002.csv",
           "Sense_current,Battery_current,Current_ratio,Battery_impedance,Rectified_Impedance\n"
           "(1.0+2.0j),(3.0-1.0j),(0.5+0.1j),(0.2+0.04j),(0.17-0.02j)\n")
    _write(f"{root}/profiles/data/00002.txt", "notes")
    _write(f"{root}/profiles/data/00003.csv",
           "Voltage_measured,Current_measured,Temperature_measured,Current_charge,Voltage_charge,Time\n"
           "3.5,1.5,6.0,1.5,4.5,900\n3.75,1.5,8.0,1.5,4.5,1800\n")
    # Same columns as 00003.csv in another order.
    _write(f"{root}/profiles/data/00004.csv",
           "Time,Voltage_charge,Current_charge,Temperature_measured,Current_measured,Voltage_measured\n"
           "5,4.6,1.4,7.0,1.3,3.6\n")
    _write(f"{root}/profiles/data/00005.csv", "")
    rows = [HEADER, [44248.5, 0.0, 0.0, 1, 3.3, -1.0, 25.5, "lfp "], [44248.50001, 1.0, 1.0, 2, 3.2, -1.0, 26.0, None]]
    _xlsx(f"{root}/cells/LFP/05C/a.xlsx", rows)
    _write(f"{root}/cells/LFP/05C/b.txt", "log")
    _xlsx(f"{root}/cells/LFP/05C/c.xlsx", rows[:2])
    _xlsx(f"{root}/cells/NMC/35 °C/a.xlsx", rows)


def test_pipeline_runs_on_a_file_tree(spark, tmp_path):
    from cellcycles.plans.pipeline import Pipeline
    from cellcycles.sources.raw import TreeSource

    root = str(tmp_path)
    build_tree(root)
    pipe = Pipeline(spark, root, source=TreeSource(spark, root))
    charge = {r.CycleNumber: r for r in pipe.gold_charge().collect()}
    assert set(charge) == {2, 3}
    assert charge[2].CycleVoltage_Median == 3.625 and charge[2].CycleDuration == 0.5
    cells = {(r.Manufacture, r.CycleNumber): r.CycleStaticTemperatue for r in pipe.gold_cells().collect()}
    assert cells == {("LFP", 0): 5, ("LFP", 2): 5, ("NMC", 0): 35}
    silver = pipe.silver_impedance().first()
    assert silver.SenseCurrent_Real == 1.0 and silver.AmbientTemperature == 24
