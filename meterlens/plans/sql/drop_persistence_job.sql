-- lines above 10 GB in two or more cycles: drops, sustained drops, percentage
WITH @cycles@, @persistence@
SELECT * FROM result
