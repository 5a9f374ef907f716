SELECT * FROM embedded
