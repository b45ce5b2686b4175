SELECT * FROM (${cleaned_extract})
