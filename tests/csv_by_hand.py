"""A character-by-character CSV reader that tests compare the Spark parser with.

It follows the landing-area CSV rules directly, one file at a time, so the
Spark parser can be compared with it record by record.
"""

KNOWN = ["id", "first_name", "last_name", "email", "phone", "address", "gender", "country"]


def split_records(text):
    """Yield (raw_text, [raw fields]) per record, blank lines skipped."""
    if text.startswith("﻿"):
        text = text[1:]
    i, n = 0, len(text)
    while i < n or i == 0:
        start = i
        fields = []
        while True:
            if i < n and text[i] == '"':
                j = i + 1
                while j < n:
                    if text[j] == '"':
                        if j + 1 < n and text[j + 1] == '"':
                            j += 2
                            continue
                        break
                    j += 1
                if j >= n:  # unclosed: runs to the end
                    fields.append(text[i:n])
                    i = n
                else:
                    k = j + 1
                    while k < n and text[k] not in ",\n" and not (text[k] == "\r" and k + 1 < n and text[k + 1] == "\n"):
                        k += 1
                    fields.append(text[i:k])
                    i = k
            else:
                k = i
                while k < n and text[k] not in ",\n" and not (text[k] == "\r" and k + 1 < n and text[k + 1] == "\n"):
                    k += 1
                fields.append(text[i:k])
                i = k
            if i < n and text[i] == ",":
                i += 1
                continue
            break
        end = i
        if i < n and text[i] == "\r":
            i += 1
        if i < n and text[i] == "\n":
            i += 1
        raw = text[start:end]
        if raw != "":
            yield raw, fields
        if i >= n:
            break


def value(field):
    if field.startswith('"'):
        body, j = [], 1
        while j < len(field):
            if field[j] == '"':
                if j + 1 < len(field) and field[j + 1] == '"':
                    body.append('"')
                    j += 2
                    continue
                break
            body.append(field[j])
            j += 1
        return "".join(body)
    return None if field == "" else field


def parse_file(text):
    """(header names, [(record_no, raw, values)])."""
    recs = list(split_records(text))
    if not recs:
        return [], []
    header = [value(f).strip(" ").lower() if value(f) is not None else "" for f in recs[0][1]]
    out = []
    for no, (raw, fields) in enumerate(recs[1:], start=1):
        out.append((no, raw, [value(f) for f in fields]))
    return header, out


def scan_rows(file_name, text):
    header, recs = parse_file(text)
    rows = []
    for no, raw, values in recs:
        row = {"file_name": file_name, "record_no": no}
        for c in KNOWN:
            pos = header.index(c) if c in header else -1
            row[c] = values[pos] if 0 <= pos < len(values) else None
        rows.append(row)
    return rows
