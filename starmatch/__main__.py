from starmatch.cli import main

main()
