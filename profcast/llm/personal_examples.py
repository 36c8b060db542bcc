"""Labelled sentences that the model of personal data learns from.

All of it is made up.  ``{kind}`` stands for personal data of that kind; the other numbers,
names and words are none.  Every sentence is filled in several times.
"""

from __future__ import annotations

SENTENCES = """
call me at {phone} after six .
my phone number is {phone} , please ring twice
tel. {phone}
Tel : {phone} or fax {phone}
phone {phone} , mail {email}
mobile {phone} and office {phone}
Telefon {phone} , Herr {name}
Sie erreichen Frau {name} unter {phone} .
teléfono {phone} , pregunte por la Señora {name}
appelez le {phone} pour Madame {name}
téléphone : {phone}
text {phone} to reach Dr. {name}
write to {email} for details
contact {email} or {phone}
email : {email}
e-mail {email} , name {name}
schreiben Sie an {email} bitte
my name is {name} and I live here
Name : {name}
Mr. {name} will answer soon
Mrs {name} and Mr {name} came by
signed by Dr {name} , account {account}
please pay to {account} today
IBAN {account}
IBAN : {account} ( Frau {name} )
Konto {account} bis Freitag
reach the desk on {phone} .
{phone} is the number of Ms {name} .
{email}
{account} belongs to Herr {name}
the years {other} were good
on {other} we met at the station
page {other} of the report
it costs {other} in the shop
order {other} has shipped
ISBN {other}
version {other} is out
the score was {other} at half time
between {other} people came to see it
chapter {other} , line 12
Mr. and Mrs. are titles
the name of the game is chess
her name was not given
look at the red dot on the wall
he sat at home . dot com firms fell
the part number {other} is wrong
total {other} units , of which 12 were lost
at {other} the train left
measured {other} in the lab
Dr. who ?
population {other} in the last count
token {other} and so on
coordinates {other} on the map
""".strip().splitlines()

VALUES = {
    "phone": ["( 555 ) 010 - 7788", "555 - 010 - 4477", "555 . 010 . 9031", "0170 5550142", "030 / 5550 1234", "01 55 50 01 42", "555 010 2299", "0049 170 5550163",
              "( 030 ) 5550 188", "600 555 017"],
    "email": ["jane dot roe at example dot com", "roe ( at ) example . org", "info [ at ] mail . example . net", "j . roe at example dot org",
              "sales ( at ) example ( dot ) com", "max at mail dot example dot de", "roe42 [ at ] example [ dot ] com", "ana _ roe at example dot es"],
    "name": ["Jane Roe", "Max Mustermann", "Roe", "John Q . Public", "Ana María Pérez", "Jean Dupont", "Erika Musterfrau", "Lee"],
    "account": ["DE00 1234 5678 9012 3456 78", "FR00 1234 5678 9012 3456 7890 123", "ES0012345678901234567890", "DE00123456789012345678", "NL00 BANK 0123 4567 89"],
    "other": ["1998 - 2004", "2024 - 05 - 01", "1 , 234 . 50", "12 . 03 . 2021", "978 - 3 - 16 - 148410 - 0", "100 000", "3 . 14159265", "10 : 30", "4 - 2", "2 . 0 . 11", "48213377",
              "1 200 000", "20240501", "0 . 5 - 0 . 75", "1234567890123", "9b0b3c6a43eb78", "52 . 5200 , 13 . 4050", "1 2 3 4 5 6 7 8", "12 / 2019", "300 - 400"],
}
