"""Raw JSON, XML and CSV snapshot documents read into records; the documents are made up here."""

from __future__ import annotations

import os

from starloom.sources.documents import csv_columns, json_records, union_snapshots, xml_records


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_json_records_keep_document_order(spark, workdir):
    _write(workdir, "a/2025/01/06/0615.json", '[{"id": 3, "text": "Kunde C"}, {"id": 1, "text": "Kunde A"},\n'
                                              ' {"id": 3, "text": "Kunde C2"}]')
    _write(workdir, "a/2025/01/07/0615.json", '[]')
    _write(workdir, "b/x.json", '{"customers": [{"id": 7, "text": "Größe, Zürich"}], "total": 1}')
    rows = json_records(spark, os.path.join(workdir, "a"), "id bigint, text string").collect()
    assert sorted((r.record_no, r.id, r.text) for r in rows) == [(1, 3, "Kunde C"), (2, 1, "Kunde A"),
                                                                 (3, 3, "Kunde C2")]
    wrapped = json_records(spark, os.path.join(workdir, "b"), "id bigint, text string", array_field="customers")
    assert [(r.record_no, r.id, r.text) for r in wrapped.collect()] == [(1, 7, "Größe, Zürich")]


def test_xml_records_ignore_namespaces_at_any_depth(spark, workdir):
    body = ('<soap:Envelope xmlns:soap="urn:s" xmlns:ns2="urn:x"><soap:Body><ns2:GetResponse>'
            '<ns2:ProjectRole><ns2:projectRoleID>300</ns2:projectRoleID><ns2:name>Berater</ns2:name>'
            '<ns2:external>80.5</ns2:external></ns2:ProjectRole>'
            '<ns2:ProjectRole><ns2:projectRoleID>301</ns2:projectRoleID><ns2:name>Leitung </ns2:name>'
            '</ns2:ProjectRole></ns2:GetResponse></soap:Body></soap:Envelope>')
    _write(workdir, "roles/0615.xml", body)
    rows = xml_records(spark, os.path.join(workdir, "roles"), "ProjectRole",
                       "projectRoleID bigint, name string, external double").collect()
    assert sorted((r.projectRoleID, r.name, r.external) for r in rows) == [(300, "Berater", 80.5),
                                                                           (301, "Leitung ", None)]


def test_csv_columns_by_position_and_header(spark, workdir):
    _write(workdir, "deals/export.csv", '1,x,"multi\nline",0,Acme\n2,y,z,1,"Beta, Inc"\n')
    rows = csv_columns(spark, os.path.join(workdir, "deals"), [0, 3, 4, 9], ["id", "status", "customer", "none"])
    assert sorted(tuple(r) for r in rows.collect()) == [("1", "0", "Acme", None), ("2", "1", "Beta, Inc", None)]
    _write(workdir, "abs/hr.csv", "Name;Mail;Typ\nA;a@x;Urlaub\n")
    hr = csv_columns(spark, os.path.join(workdir, "abs"), [1, 2], ["mail", "absence_type"], header=True, sep=";")
    assert [tuple(r) for r in hr.collect()] == [("a@x", "Urlaub")]


def test_union_snapshots_tags_parts_with_their_parent(spark, workdir):
    _write(workdir, "tasks/project=1001/part.json", '[{"id": 1}, {"id": 2}]')
    _write(workdir, "tasks/project=1002/part.json", '[{"id": 3}]')
    parts = json_records(spark, os.path.join(workdir, "tasks"), "id bigint")
    got = sorted((r.project_id, r.id) for r in union_snapshots(parts, r"project=(\d+)/", "project_id", "bigint")
                 .collect())
    assert got == [(1001, 1), (1001, 2), (1002, 3)]
