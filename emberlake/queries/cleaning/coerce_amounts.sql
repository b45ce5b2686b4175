SELECT line_no, property_loss, acres_burned FROM (${cleaned_extract})
