SELECT line_no, actions_taken FROM (${cleaned_extract})
