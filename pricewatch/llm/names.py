"""Names of persons: given names by gender and script, and surnames that are rarely anything else."""

from __future__ import annotations

GIVEN_NAMES = {
    "female latin": """Anna Maria Julia Laura Sarah Emma Sophie Claire Lucia Carmen Elena Martha Helen Alice Ingrid Monika
        Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly
        Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda
        Pamela Nicole Samantha Katherine Catherine Christine Debra Rachel Carolyn Janet Virginia Heather Diane Olivia Julie
        Joyce Victoria Kelly Christina Joan Evelyn Lauren Judith Megan Andrea Cheryl Hannah Jacqueline Teresa Gloria Sara
        Janice Ann Kathryn Abigail Sophia Frances Jean Judy Isabella Amber Denise Marilyn Danielle Beverly Charlotte Natalie
        Theresa Diana Brittany Doris Kayla Alexis Lori Marie Jane Lucy Chloe Zoe Ella Mia Amelia Isla Freya Fiona Eleanor
        Louise Ursula Petra Sabine Claudia Susanne Birgit Heike Gabriele Renate Karin Katrin Katharina Lena Lea Johanna
        Christiane Angelika Brigitte Helga Gisela Hildegard Elke Anja Silke Ulrike Franziska Greta Frieda Heidi Nathalie
        Isabelle Sylvie Valérie Véronique Françoise Monique Camille Manon Élodie Céline Amélie Chantal Aurélie Juliette
        Hélène Geneviève Margaux Isabel Ana Pilar Dolores Josefa Cristina Marta Paula Raquel Beatriz Rocío Silvia Lucía María
        Inés Sofía Valentina Camila Gabriela Alejandra Daniela Mariana Fernanda Guadalupe Juana Luisa Chiara Giulia Francesca
        Federica Alessandra Paola Giovanna Agnieszka Katarzyna Małgorzata Magdalena Zofia Ewa Joanna Aleksandra Jana Zuzana
        Eszter Katalin Ilona Astrid Sigrid Solveig Linnea Annika Kirsten Mette Aino Fatima Aisha Leila Yasmin Zeynep Ayşe
        Elif Priya Anjali Deepika Sunita Lakshmi Yuki Sakura Yoko Keiko Mei Ngozi Amina""",
    "male latin": """Thomas Michael Peter Martin David Daniel Robert Carlos Miguel Antonio Pierre Louis Hans Stefan James Henry
        John William Richard Joseph Charles Christopher Matthew Anthony Donald Steven Stephen Paul Andrew Joshua Kenneth Kevin
        Brian George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Larry Justin Scott Brandon
        Benjamin Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Douglas Zachary Kyle Noah
        Ethan Jeremy Walter Christian Keith Roger Terry Austin Sean Gerald Carl Dylan Harold Jordan Jesse Bryan Lawrence
        Arthur Gabriel Bruce Logan Albert Willie Alan Juan Wayne Elijah Randy Vincent Ralph Roy Eugene Russell Bobby Philip
        Harry Oliver Oscar Leo Simon Graham Neil Nigel Trevor Ian Stuart Duncan Alistair Liam Connor Frank Fred Tom Jim Bob
        Mike Steve Dave Joe Klaus Jürgen Wolfgang Günter Horst Manfred Uwe Dieter Bernd Helmut Werner Gerhard Heinz Karl Kurt
        Otto Fritz Franz Josef Johannes Matthias Andreas Markus Sebastian Florian Tobias Lukas Felix Jonas Jan Jens Sven Lars
        Björn Rainer Ralf Ulrich Volker Jean Jacques François Philippe Michel Alain Bernard André Nicolas Laurent Julien
        Olivier Thierry Stéphane Sébastien Guillaume Antoine Mathieu Étienne René Gérard Hugo Théo Lucas José Manuel Francisco
        Javier Jesús Rafael Pedro Alejandro Fernando Sergio Pablo Jorge Alberto Luis Álvaro Diego Adrián Raúl Enrique Ramón
        Vicente Andrés Joaquín Santiago Eduardo Ricardo Roberto Mario Giuseppe Giovanni Luca Marco Matteo Lorenzo Alessandro
        Francesco Paolo Stefano Piotr Krzysztof Andrzej Tomasz Paweł Marcin Jakub Wojciech Pavel Jiří Petr Tomáš László István
        Zoltán Erik Nils Olaf Anders Magnus Mikael Jukka Mikko João Paulo Mohammed Muhammad Ahmed Ali Hassan Omar Ibrahim
        Mehmet Mustafa Emre Raj Rahul Amit Sanjay Vijay Arjun Hiroshi Takashi Kenji Wei Chinedu Kwame""",
    "female cyrillic": """Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Анастасия Юлия Людмила Галина Марина
        Валентина Надежда Виктория Дарья Ксения Александра Алина Полина София Вера Нина Тамара Лариса Евгения Оксана""",
    "male cyrillic": """Иван Пётр Сергей Дмитрий Николай Андрей Алексей Михаил Александр Владимир Евгений Максим Павел Виктор
        Юрий Олег Игорь Василий Анатолий Роман Константин Антон Борис Денис Кирилл Григорий Фёдор Никита Степан Артём""",
    "female greek": "Μαρία Ελένη Αικατερίνη Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Κωνσταντίνα Ευαγγελία Ιωάννα Χριστίνα",
    "male greek": "Γεώργιος Ιωάννης Κωνσταντίνος Δημήτριος Νικόλαος Παναγιώτης Βασίλειος Χρήστος Αθανάσιος Μιχαήλ Γιώργος Νίκος",
}
SURNAMES = """Smith Johnson Williams Jones Davis Rodriguez Rodríguez Martinez Martínez Hernandez Hernández Lopez López Gonzalez
    González Wilson Anderson Taylor Jackson Thompson Harris Sanchez Sánchez Ramirez Ramírez Robinson Nguyen
    Campbell Mitchell Roberts Gomez Gómez Phillips Evans Diaz Díaz Edwards Collins Stewart Morales Murphy Gutierrez
    Gutiérrez Peterson Bailey Richardson Watson Chavez Bennett Mendoza Ruiz Hughes Alvarez Álvarez Sanders
    Jimenez Jiménez Myers Sullivan Jenkins Perez Pérez Garcia García Fernandez Fernández Vazquez Vázquez Muñoz
    Domínguez O'Brien O'Connor MacDonald McDonald Müller Mueller Schmidt Schneider Schulz Hoffmann Schäfer Schröder
    Zimmermann Krüger Hofmann Hartmann Schmitt Schmitz Lehmann Schulze Köhler Herrmann Dubois Durand Leroy
    Moreau Lefebvre Bertrand Fournier Girard Dupont Lambert Rousseau Rossi Russo Ferrari Esposito Bianchi
    Ricci Kowalski Kowalska Nowak Wiśniewski Novák Nováková Horváth Nagy Szabó Hansen Johansen Olsen Larsen Andersen
    Nielsen Jensen Pedersen Johansson Andersson Karlsson Nilsson Eriksson Korhonen Virtanen Oliveira Pereira
    Yılmaz Patel Sharma Singh Gupta Kumar Tanaka Suzuki Yamamoto Watanabe Takahashi Okafor Mensah
    Иванов Иванова Смирнов Смирнова Кузнецов Кузнецова Попов Попова Васильев Васильева Петров Петрова Соколов Соколова
    Михайлов Михайлова Новиков Новикова Фёдоров Фёдорова Морозов Морозова Волков Волкова Шевченко Коваленко Бондаренко
    Παπαδόπουλος Παπαδοπούλου Οικονόμου Παπαγεωργίου"""
