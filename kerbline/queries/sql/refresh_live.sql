SELECT * FROM $overview
