SELECT guest_id, person_id, group_size FROM persons
