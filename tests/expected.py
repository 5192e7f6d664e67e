"""Letter rows calculated row by row in plain Python, to compare the jobs with."""

import re
from collections import defaultdict

REASON = "Denial due to policy terms and coverage limitations."
# Which amount of which coverage code a letter prints; positions in a coverage line.
AMOUNTS = (("BI", 3), ("BI", 4), ("PD", 5), ("COMP", 6), ("COLL", 6))


def sentence(state, amounts):
    person, accident, damage, comprehensive, collision = ("" if a is None else str(a) for a in amounts)
    extra = lambda name, amount: f", {name} deductible ${amount}" if amount else ""
    if state == "CA":
        return (f"Bodily injury liability of ${person} per person / ${accident} per accident, property damage "
                f"liability of ${damage}" + extra("comprehensive", comprehensive) + extra("collision", collision))
    if state == "TX":
        return f"Liability coverage of ${person}/{accident}, property damage ${damage}" + extra("collision", collision)
    return f"Coverage limits: BI {person}/{accident}, PD {damage}"


def letter_rows(claims, vehicles, lines, lenient=False):
    """``(claim number, policy, name, loss date, vehicle, amounts, sentence)`` per letter row."""
    key = lambda x: x if x is None or not lenient else x.rstrip(" ").lower()
    groups = defaultdict(list)
    for line in lines:
        groups[key(line[0]), key(line[1])].append(line)
    named = defaultdict(list)
    for v in vehicles:
        named[v[0]].append(v)
    cover = {}
    for pair, own in groups.items():
        most = lambda values: max((v for v in values if v is not None), default=None)
        amounts = tuple(most(x[at] for x in own if key(x[2]) == key(code)) for code, at in AMOUNTS)
        state = most(key(x[7]) for x in own)
        cover[pair] = amounts, state and (state.upper() if lenient else state)
    out = []
    for claim_id, number, policy, loss, name, _ in claims:
        for _, vin, *label in named.get(claim_id) or [(claim_id, None, None, None, None)]:
            known = policy is not None and vin is not None
            amounts, state = cover.get((key(policy), key(vin)), ((None,) * 5, None)) if known else ((None,) * 5, None)
            out.append((number, policy, name, loss, " ".join("" if x is None else str(x) for x in label),
                        amounts, sentence(state, amounts)))
    return out


def acknowledgments(*tables, lenient=False):
    return [(*r[:5], *r[5]) for r in letter_rows(*tables, lenient=lenient)]


def denials(*tables, lenient=False):
    return [(*r[:5], r[6], REASON) for r in letter_rows(*tables, lenient=lenient)]


def coverage_on(day, lines):
    """``(status, amounts, state)`` of a policy vehicle's dated lines on one day."""
    valid = [x for x in lines if day is not None and (x[8] is None or x[8] <= day) and (x[9] is None or day < x[9])]
    most = lambda values: max((v for v in values if v is not None), default=None)
    amounts = tuple(most(x[at] for x in valid if x[2] == code) for code, at in AMOUNTS)
    status = "no_lines" if not lines else "no_loss_date" if day is None else "in_force" if valid else "not_in_force"
    return status, amounts, most(x[7] for x in valid)


def at_loss(claims, vehicles, terms):
    """One row per claim and vehicle with the coverage of the loss date."""
    named, groups = defaultdict(list), defaultdict(list)
    for v in vehicles:
        named[v[0]].append(v)
    for line in terms:
        groups[line[0], line[1]].append(line)
    out = []
    for claim_id, number, policy, loss, *_ in claims:
        for _, vin, *label in named.get(claim_id) or [(claim_id, None, None, None, None)]:
            lines = groups[policy, vin] if policy is not None and vin is not None else []
            status, amounts, state = coverage_on(loss, lines)
            out.append((claim_id, number, policy, loss, vin, " ".join("" if x is None else str(x) for x in label),
                        status, state, *amounts, sentence(state, amounts)))
    return out


def filled(template, values):
    """The template with each ``{Name}`` that ``values`` has replaced once."""
    text = lambda m: m[0] if m[1] not in values else "" if values[m[1]] is None else str(values[m[1]])
    return re.sub(r"\{(\w+)\}", text, template)


def letters(requests, templates, claims, vehicles, lines, terms):
    """``(request, claim number, type, VIN, status at loss, text, corrected text)`` per letter."""
    sent, right = letter_rows(claims, vehicles, lines), at_loss(claims, vehicles, terms)
    by_claim, out = defaultdict(list), []
    for a, b in zip(sent, right):
        by_claim[a[0]].append((a, b))
    names = ("BI_PerPerson", "BI_PerAccident", "PD_Limit", "COMP_Ded", "COLL_Ded")
    for request, number, kind, _ in requests:
        if kind not in ("acknowledgment", "denial") or kind not in templates:
            continue
        for a, b in by_claim[number]:
            texts = []
            for amounts, sentence_ in ((a[5], a[6]), (b[8:13], b[13])):
                denial = kind == "denial"
                values = dict.fromkeys(names) if denial else dict(zip(names, amounts))
                values |= {"CoverageDescription": sentence_ if denial else None, "DenialReason": REASON if denial else None}
                texts.append(filled(templates[kind], values | {
                    "RequestID": request, "ClaimNumber": number, "LetterType": kind, "Status": "ok", "PolicyNumber": a[1],
                    "InsuredName": a[2], "LossDate": a[3], "Vehicle": a[4]}))
            out.append((request, number, kind, b[4], b[6], *texts))
    return out
