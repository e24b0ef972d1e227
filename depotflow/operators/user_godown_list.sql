-- Godown assignments with godown details; repeated assignments repeat.
SELECT ug.mobile_number, g.godown_id, g.godown_name, g.godown_type, g.sort_order, g.is_active
FROM user_godowns ug JOIN godowns g ON g.godown_id = ug.godown_id
