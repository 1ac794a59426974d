SELECT * FROM orgs
