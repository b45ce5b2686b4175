SELECT file_name, line_no, longitude, latitude FROM (${cleaned_exports})
