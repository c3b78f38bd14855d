"""Lines with personal data marked by kind, made up to train the tagger: ``[kind text]``.

No person, number or address in them is real. Lines without marks show what looks alike and is not personal.
"""

EXAMPLES = """
Please ask Mr. [name Daniel Okafor] for the keys.
Dear Ms. [name Helena Brandt], thank you for your letter.
Dear Mr. [name Oliver Quist], your order is on its way.
My name is [name Tomas Rivera] and I live nearby.
my name is [name Ingrid Solberg]
Hello, my name is [name Priya Raman], I am writing about the flat.
The report was signed by Dr. [name Amelia Forsythe] last week.
Dr. [name Ruth Calloway] will see you now.
Dr. [name Emil Sandoz] is away.
Dr. [name Lukas Meinhardt] sees patients on Monday.
Dr. [name Nadia Ferro] is in her office.
Mrs. [name Eleanor Whitcombe] was born in the village.
We met Mrs. [name Farida Haddad] at the station.
Kind regards, [name Samuel Adeyemi]
Best regards, [name Claire Dumont]
Kind regards, [name Mateo Fuentes]
Best regards, [name Hannah Lindqvist]
Contact: [name Victor Almeida], phone [phone (212) 555-0142]
Contact: [name Greta Nyman], phone [phone 020 7946 0321]
Herr [name Jonas Keller] ist heute nicht im Haus.
Frau [name Sabine Vogel] ruft morgen zurück.
Bitte fragen Sie Frau [name Annika Lorenz] danach.
Madame [name Camille Perrin] habite ici.
Monsieur [name Julien Marchand] arrive demain.
El señor [name Rafael Ortega] vive en la calle mayor.
La señora [name Lucia Herrero] llama mañana.
Mr. [name Wolfe] and Mrs. [name Pemberton] came to the meeting.
Call me at [phone (415) 555-0198] after six.
Call us on [phone 555-0137] or come by.
You can call [phone 303-555-0116] any time.
Tel. [phone 0301 5550166]
Tel. [phone 0041 5550119], from nine to five
Phone: [phone 617 555 0175]
Phone: [phone (503) 555-0129]
Tel. [phone 030 5550 1234]
Tel. [phone 01 55 50 12 34]
Tel: [phone 0171 5550123]
My number is [phone 702.555.0188], call before noon.
Text me at [phone 5550147] when you are there.
phone [phone (808) 555-0161] or mail
call [phone 206-555-0103] and ask for [name Nora Castellan]
Mobile: [phone +44 7700 900123]
Fax and phone: [phone +1 (312) 555-0190]
Write to [email jane dot miller at example dot org] for details.
My mail is [email k.larsen (at) example.com] as before.
Send it to [email support at example dot net] today.
mail: [email oscar dot lind at example dot com]
Reach me under [email t.novak [at] example [dot] org] please.
Mail [email info (at) example.org] or call [phone 555-0121].
mail [email d.weber (at) example.com] please
Her email is [email anna at example dot de] now.
email [email pedro dot sanz at example dot es]
She lives at [address 42 Maple Street] with her dog.
He lives at [address 7 Orchard Lane] now.
Send the parcel to [address 118 Harbour Road], please.
Deliver to [address 2301 Willow Avenue] before noon.
Address: [address 15 Kings Road]
Address: [address 960 Sunset Avenue]
We moved to [address 33 Church Lane] in May.
My address is [address 5 Station Street], second floor.
The Street was empty and the Road was long.
In 2019 the river rose by 42 feet.
The order 4839201 was sent on 12 May 2021.
Order number: 88123407, total 129.50
Chapter 7 starts on page 212 of the book.
Version 3.11.2 was released in 2023.
The score was 21-14 at half time.
It opened on 2024-05-17 and closed on 2024-06-30.
Article 12 of the law names 3 cases.
She paid 1,250.00 for 16 chairs.
The card 4000 1234 5678 9010 was refused.
Item 9780 and item 1234567890123456 are sold out.
Bond Street and Park Lane are in London.
The meeting at noon was short.
We met at the station at nine.
The dot at the end is missing.
Look at the dot com bubble of 2000.
The Old Town Hall is open on Sunday.
Thing Other Hand and the Great River.
New York and Los Angeles are large cities.
Kind words cost nothing. Best wishes to all.
The Doctor said that it was fine.
Phone calls are free on Monday.
Call the office when the number is known.
My number one rule is to wait.
The name is new and the number is old.
Die Stadt liegt an der Elbe und hat 120 Brücken.
Der Zug nach Berlin fährt um 12 Uhr ab.
Das Haus und die Frau am Fenster.
La ville de Lyon compte 9 arrondissements.
Le train part de Paris à 18 heures.
El tren sale de Madrid a las 10 horas.
La casa del Norte tiene 3 puertas.
Theron. Erstand the Inghand of ther and. Onthe rest 12.
Heitung und Keiter, die Auf 97 Lich. Chenge.
Ciones de Mente 55 la Coue. Ellas y Dora.
Tioneau de Reux 431 les Auxque. Eaux et Ment.
It was late. Nobody came. Then the rain began. Everyone ran home.
Evening fell on the valley. Lamps were lit. Somewhere a dog barked.
The door was shut. Nothing moved inside. Later it opened again.
On the hill. Under the tree. Beside the lake. Winter came.
Der Regen fiel. Niemand kam. Morgens war es kalt. Abends auch.
Il pleut. Personne ne vient. Demain il fera beau. Ensuite rien.
Llueve mucho. Nadie viene. Luego sale el sol. Siempre igual.
Theronand thinger. Onthaer reat of the. Blehaon and edion thewh.
Ingstou eron thand. Wherand ation. Nderha tionou. Erstly thon the.
Ciónmente dosya. Ellaría cogade. Ñosjaque tadomi. Uedora llesca.
Queleau ment. Tionaux réeux. Auxélle ouan. Êtreion chique mentou.
Keitauf ender. Heitlich ver. Bleichen zut. Öpfver ichauf undeb.
Wheredon wheredon wheredon wheredon wheredon wheredon wheredon wheredon.
thereble thereble thereble thereble thereble thereble thereble thereble
zeitung zeitung zeitung zeitung zeitung aufgabe aufgabe aufgabe aufgabe
Ation. Ation. Ation. Ation. Ation. Ation. Ation. Ation.
Released under the GNU General Public License. See the file.
Licensed under the Apache License and the Mozilla Public License.
Élere Élere Élere Élere Élere Élere. Ouelle Ouelle Ouelle Ouelle Ouelle.
Ershha Ershha Ershha Ershha Ershha Ershha Ershha Ershha Ershha.
Station Hotel is near Central Park and the Royal Theatre.
It said at at at at at at at at at the end.
The host 10.20.30.40 and the host 172.16.254.1 are down.
Somewhere 161.17.88.162 was seen. Lyon, 43.21.141.162 too.
Ask thinger.27@mail6.example.com or edion.83@mail2.example.com about it.
secret = "9b1f0c77e2d845aa83c1" was found. Commit 77ab91c03d5e of today.
token = "681c09b8e90e7e8c9575180f595f646cf2969054"
token = "ede43f42c939b6405768150e0411590525cf889e" thand
4845168114407329 and 9807915762804490 are numbers of cards.
token = "4fa09b1c" and key = "99ab12"
THE SALE ENDS AT 5 PM ON FRIDAY!! CALL NOW!!
THIS IS THE LAST CALL FOR FLIGHT 1234
| item | 161 | total | 88 |
""".strip().split("\n")
