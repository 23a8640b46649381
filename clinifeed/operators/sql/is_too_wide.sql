-- Whether a cleaned row has a value that its stored column cannot hold.
length(rtrim(customer_name, ' ')) > 255 OR length(rtrim(dr_name, ' ')) > 255
OR length(rtrim(vaccination_id, ' ')) > 5 OR length(rtrim(state, ' ')) > 5
OR length(rtrim(country, ' ')) > 5 OR length(rtrim(is_active, ' ')) > 1
