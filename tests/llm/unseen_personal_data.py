"""Hand-written held-out sentences for the PII model, some with formats not seen in training.

Every name, address, number and credential is made up for the tests, or is a published example.
Each entity is annotated with an opening `«kind:` and a closing `»`.
"""

import re
from collections import Counter

ANNOTATED_TEXT = """
We met «person:Jane Roe» at «address:12 Elm Street» last spring.
Dear «person:John Smith», your parcel has been sent.
The minutes were taken by «person:Priya Raman» and approved.
According to «person:Carlos Ortega», the bridge is safe.
Please forward this to «person:Emily R. Stanton» before Friday.
Hello «person:Tobiah», are you coming tonight?
Frau «person:Kesselring» hat gestern angerufen.
Kind regards, «person:Nkechi Obuya»
The tenant, «person:Wolfgang Brandt-Meyer», paid late.
Patient «person:Sarah McAllister» was discharged on Monday.
Witnesses named «person:Oluwaseun Adeyemi» as the owner.
It was signed by «person:Peter van Dijk» in person.
Send the keys to «address:221 Baker Road», second floor.
Our old flat was «address:4 Upper Maple Crescent» in the north.
Deliveries: «address:1600 Juniper Parkway», rear entrance.
Elle habite au «address:18 rue Lafontaine» depuis un an.
Vive en «address:Calle Mayor 27» desde enero.
The fire began at «address:75B Orchard Lane» after midnight.
Her office is at «address:350 5th Avenue» now.
Er wohnt in der «address:Lindenstraße 14» in Bonn.
Wire the deposit to «iban:DE89 3704 0044 0532 0130 00» by Monday.
Bank details «iban:GB82 WEST 1234 5698 7654 32», reference rent.
Virement sur «iban:FR14 2004 1010 0505 0001 3M02 606» merci.
Refunds go to «iban:NL91ABNA0417164300» as agreed.
Konto: «iban:CH93 0076 2011 6238 5295 7».
Use «iban:NO93 8601 1117 947» for the fee.
You can reach me on «phone:07700 900123» after six.
Mobile «phone:+91 98765 43210» is switched off.
Telefon: «phone:030/23125678» oder per Post.
Our desk answers at «phone:(415)555-0132» on weekdays.
Appelez le «phone:01 99 00 12 34» demain.
Text «phone:202 555 0188» to confirm.
His cell is «phone:2025550143» these days.
The form lists «ssn:219-09-9999» as her number.
Taxpayer «ssn:078 05 1120» owes nothing.
Social Security No. «ssn:457.55.5462» was misused.
SSN# «ssn:219099999» is on file.
export DB_PASSWD=«secret:tr0ub4dor77x»
{"client_secret": "«secret:Zx81kQp0LmN4vB7cR2tY9wEs»"}
Authorization: Bearer «secret:tok-live-9fK2mQ7xL0pR4sT8vW1yZ3bN»
The passphrase: «secret:purplemonkeydishwasher»
Log in with pwd=«secret:Winter2031» and change it.
My password is «secret:hunter2hunter2» so keep it safe.
Questions go to «email:help-desk+eu@mail.example.com» at any time.
Reach «email:jroe (at) example (dot) net» for slides.
Mail «email:j.roe AT example DOT edu» instead.
Try «email:roe{at}example.org» as well.
The gateway answers on «ip:2001:db8:85a3::8a2e:370:7334» only.
Blocked client «ip:2001:db8::1» twice today.
Traffic came via «ip:198.51.100.23»:8080 overnight.
Peer «ip:fd12:3456:789a:1:0:0:0:1» went down.
We watched Doctor Who until midnight.
Dear Customer, thank you for waiting.
Hello World is the first program that people write.
The New York Stock Exchange closed early.
Wall Street fell 300 points on Tuesday.
The United Nations met in Geneva in March 2019.
Invoice 2024-000173 is due on 15/03/2025.
The train leaves at 10:45:30 from platform 9.
About 1,250,000 people live within 25 miles.
Upgrade to release 11.4.2 or build 20240117.
The key to success is a strong password policy.
Use std::vector and call reserve first.
It is a 20 minute drive to the coast.
ISBN 978-3-16-148410-0 is out of print.
The Victoria Falls lie on the Zambezi.
Serial AB12 3456 7890 1234 is stamped on the case.
""".strip().splitlines()

_ENTITY_PATTERN = re.compile("«(\\w+):(.*?)»")


def unmarked(marked):
    """Return the sentence without annotations and its entity spans as (kind, start, end)."""
    spans = []
    for match in _ENTITY_PATTERN.finditer(marked):
        start = len(_ENTITY_PATTERN.sub(r"\2", marked[: match.start()]))
        spans.append((match[1], start, start + len(match[2])))
    return _ENTITY_PATTERN.sub(r"\2", marked), spans


def count_entity_matches(model):
    """Return counts of exact matches, annotated entities and predicted entities, by kind."""
    match_counts = Counter()
    true_counts = Counter()
    predicted_counts = Counter()
    for text, true_spans in map(unmarked, ANNOTATED_TEXT):
        predicted_spans = model.tag(text)
        match_counts.update(span.kind for span in predicted_spans if span in true_spans)
        true_counts.update(kind for kind, _, _ in true_spans)
        predicted_counts.update(span.kind for span in predicted_spans)
    return match_counts, true_counts, predicted_counts
