SELECT _id, has_wifi, has_breakfast, has_cable_tv FROM families
